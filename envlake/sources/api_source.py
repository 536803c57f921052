"""The paged API as a Python data source: ``spark.read.format("envlake_api")``.

Options: ``endpoint``, ``path`` (with ``{key}``), ``keys`` (comma-separated request keys),
``transport`` ('http' with ``base_url`` and ``api_key_env``, or 'files' with ``root``), ``limit``,
``retries``, ``backoff``, ``keys_per_partition`` and ``paged``. Each input partition handles one
group of keys on an executor, with the paging and retry rules of ``envlake.sources.api``.
A filter ``key = x`` or ``key IN (...)`` is pushed into the source, which then requests only
those keys.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from envlake.functions.tasks import ship_by_value
from envlake.sources import api

ship_by_value(__name__)


class KeyGroup(InputPartition):
    def __init__(self, keys: list[str]):
        self.keys = keys


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.keys = [k for k in self.options.get("keys", "").split(",") if k]

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute == ("key",):
                self.keys = [k for k in self.keys if k == str(f.value)]
            elif isinstance(f, In) and f.attribute == ("key",):
                wanted = {str(v) for v in f.value}
                self.keys = [k for k in self.keys if k in wanted]
            else:
                yield f

    def partitions(self):
        size = max(1, int(self.options.get("keys_per_partition", 50)))
        return [KeyGroup(self.keys[i:i + size]) for i in range(0, len(self.keys), size)]

    def read(self, partition: KeyGroup):
        o = self.options
        transport = api.make_transport(o)
        endpoint, template = o["endpoint"], o.get("path", "{key}")
        limit, retries, backoff = int(o.get("limit", 1000)), int(o.get("retries", 3)), float(o.get("backoff", 1.5))
        paged = o.get("paged", "true").lower() == "true"
        for key in partition.keys:
            path = template.format(key=key)
            try:
                if paged:
                    for page, body, attempts in api.page_through(transport, endpoint, key, path, {}, limit,
                                                                 retries, backoff):
                        meta = body.get("meta") or {}
                        found = meta.get("found") if isinstance(meta.get("found"), int) else None
                        yield (endpoint, key, page, attempts, found, len(body.get("results") or []),
                               json.dumps(body, ensure_ascii=False), None)
                else:
                    text, attempts = api.fetch_text(transport, endpoint, key, path, {}, retries, backoff)
                    yield (endpoint, key, 1, attempts, None, None, text, None)
            except Exception as e:
                yield (endpoint, key, None, None, None, None, None, str(e))


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "envlake_api"

    def schema(self) -> str:
        return api.PAGE_ROW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; filter pushdown into Python sources must be switched on for it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApiDataSource)


def read_api(spark: SparkSession, endpoint: str, path: str, keys: list[str], conf: dict, **options) -> DataFrame:
    register(spark)
    reader = spark.read.format("envlake_api").option("endpoint", endpoint).option("path", path).option(
        "keys", ",".join(str(k) for k in keys))
    for k, v in {**conf, **options}.items():
        reader = reader.option(k, str(v))
    return reader.load()
