"""Paging and retry rules of the API source, with an in-memory transport."""

from __future__ import annotations

import json

import pytest


class FakeTransport:
    """Serves made-up pages: ``pages[n]`` is the body of page n; ``statuses`` lists the status
    of each attempt of every request."""

    def __init__(self, pages, statuses=None):
        self.pages, self.statuses, self.calls = pages, statuses or [200], []

    def get(self, endpoint, key, path, params, attempt):
        self.calls.append((params.get("page"), attempt))
        status = self.statuses[min(attempt, len(self.statuses) - 1)]
        return status, (json.dumps(self.pages.get(params.get("page"), {"results": []})) if status == 200 else None)


def _pages(found, per_page, n_pages, limit=1000):
    meta = {} if found is None else {"found": found, "limit": limit}
    return {p: {"results": [{}] * per_page[p - 1], "meta": meta} for p in range(1, n_pages + 1)}


def test_data_source_reads_groups_and_pushes_key_filters(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from envlake.sources.api_source import read_api
    for key, n in [("A", 3), ("B", 1), ("C", 2)]:
        # Made-up recorded pages: one page per key, A rate-limited once.
        folder = os.path.join(scratch_dir, "endpoint=things", f"key={key}", "page=1")
        os.makedirs(folder)
        rec = {"statuses": [429, 200] if key == "A" else [200],
               "text": json.dumps({"results": [{}] * n, "meta": {"found": n}})}
        with open(os.path.join(folder, "part-0.txt"), "w") as fh:
            fh.write(json.dumps(rec))
    conf = {"transport": "files", "root": scratch_dir, "backoff": 0.0, "keys_per_partition": 2}
    df = read_api(spark, "things", "things/{key}", ["A", "B", "C", "D"], conf)
    assert df.rdd.getNumPartitions() == 2
    rows = {r.key: r for r in df.collect()}
    assert (rows["A"].n_results, rows["A"].attempts, rows["C"].n_results) == (3, 2, 2)
    assert rows["D"].error is not None
    assert sorted(r.key for r in df.where(F.col("key").isin("B", "C")).collect()) == ["B", "C"]
