"""Publishing behind tests: what fails is held back, and readers keep what they had."""

from __future__ import annotations


from envlake.plans import release

KEYS = {"good": ["k", "dims"], "bad": ["k"], "bare": ["k"]}


def stored(spark, folder: str, **tables):
    """The made-up tables as stored ones."""
    found = {}
    for name, rows in tables.items():
        spark.createDataFrame(rows, "k int, dims map<string,string>, v double").write.mode("overwrite").parquet(f"{folder}/{name}")
        found[name] = spark.read.parquet(f"{folder}/{name}")
    return found


def test_only_tables_that_pass_are_published(spark, scratch_dir):
    root = f"{scratch_dir}/releases"
    first = stored(spark, f"{scratch_dir}/1", good=[(1, {"a": "x"}, 1.0)], bad=[(1, None, 1.0), (2, None, 2.0)], bare=[(1, None, None)])
    assert all(r["published"] for r in release.release_tables(first, KEYS, root).collect())
    second = stored(spark, f"{scratch_dir}/2", good=[(1, {"a": "x", "b": None}, 5.0), (1, {"a": "y"}, 6.0)],
                    bad=[(1, None, 1.0), (1, None, 2.0), (1, None, 3.0), (None, None, 4.0), (None, None, 5.0), (7, None, 6.0)], bare=[])
    report = {(r["table_name"], r["test"]): (r["failures"], r["published"]) for r in release.release_tables(second, KEYS, root).collect()}
    assert report == {("good", "not_null"): (0, True), ("good", "unique"): (0, True), ("good", "not_empty"): (0, True),
                      ("bad", "not_null"): (2, False), ("bad", "unique"): (3, False), ("bad", "not_empty"): (0, False),
                      ("bare", "not_null"): (0, False), ("bare", "unique"): (0, False), ("bare", "not_empty"): (1, False)}
    values = {name: sorted(r["v"] or 0 for r in release.read_release(spark, root, name).collect()) for name in KEYS}
    assert values == {"good": [5.0, 6.0], "bad": [1.0, 2.0], "bare": [0]}


def test_equal_maps_repeat_a_key_in_any_order(spark):
    rows = spark.sql("SELECT 1 AS k, map('a', '1', 'b', '2') AS dims UNION ALL SELECT 1, map('b', '2', 'a', '1') UNION ALL SELECT 1, map('a', '1')")
    assert release.table_failures(rows, ["k", "dims"]) == {"not_null": 0, "unique": 2, "not_empty": 0}


def test_an_unfinished_release_does_not_count(spark, scratch_dir):
    table = stored(spark, scratch_dir, good=[(1, {}, 1.0)])["good"]
    assert release.read_release(spark, f"{scratch_dir}/r", "good") is None
    release.publish(table, f"{scratch_dir}/r", "good")
    table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/r/good/release=2/parquet")
    assert release.read_release(spark, f"{scratch_dir}/r", "good").inputFiles()[0].split("release=")[1].startswith("1/")
    release.publish(table, f"{scratch_dir}/r", "good")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/r/good/release=3/csv").collect()[0]["dims"] == "{}"
