"""The shape of JSON documents: which fields they have, where, and of which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from envlake.functions.tasks import ship_by_value

ship_by_value(__name__)

# Objects under these keys of a JSON-stat document are keyed by data, not by field names.
KEYED_BY_DATA = ("value", "status", "index", "label")
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def typed_paths(document) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path, type) of every value of a decoded document; keys that are data and array positions are '*'."""
    waiting = [((), None, document)]
    while waiting:
        path, key, value = waiting.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, dict):
            waiting += [((*path, "*" if key in KEYED_BY_DATA else name), name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [((*path, "*"), None, inner) for inner in value]


def document_fields(payload: str = "payload") -> Column:
    """Column: the distinct (path, type) pairs of a valid JSON document."""
    @F.arrow_udf("array<struct<path: array<string>, type: string>>")
    def fields(payloads: pa.Array) -> pa.Array:
        return pa.array([[{"path": list(path), "type": kind} for path, kind in dict.fromkeys(typed_paths(json.loads(text)))]
                         for text in payloads.to_pylist()],
                        pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())])))

    return fields(F.col(payload))
