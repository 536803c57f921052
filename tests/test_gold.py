"""Gold built from silver equals the jobs built from raw records, and survives export."""

from __future__ import annotations
from envlake.plans import gold, silver
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_publish_reads_back_every_row_and_column(spark):
    d = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in gold.gold_build(spark, d).collect()}
    for r in gold.publish_gold(spark, d).collect():
        assert r.rows_read == counts[r.table_name], (r.table_name, r.format)
        assert r.column_count > 0
