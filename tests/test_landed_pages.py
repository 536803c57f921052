"""Importing page files that lie under keys with the data in them."""

from __future__ import annotations

import json
import os

from envlake.sources import landed


def land(root: str, key: str, records: list[tuple]) -> None:
    """Write a made-up page file."""
    path = f"{root}/bronze/openaq/v3/eu27/{key}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        json.dump({"results": [{"value": value, "period": {"datetimeFrom": {"utc": f"2023-12-31T{hour:02}:00:00Z"}}, "coverage": {"observedCount": n}}
                               for hour, value, n in records]}, file)


def test_keys_carry_the_data_and_the_latest_record_of_an_hour_wins(spark, scratch_dir):
    at = "DE/łodz-a+b/pm25/sensor=7"
    land(scratch_dir, f"{at}/page=1_0123_20240101T000000Z.json", [(0, 1.0, 1), (1, 1.0, 1), (2, 1.0, 1)])
    land(scratch_dir, f"{at}/page=2_a_b %_20240101T000000Z.json", [(1, 2.0, 2), (1, None, None)])       # a greater run id, then the last position
    land(scratch_dir, f"{at}/page=1_a_b %_20240101T000000Z.json", [(1, 3.0, 3)])                        # a smaller page
    land(scratch_dir, f"{at}/page=1_000_20240102T000000Z.json", [(2, 4.0, 4)])                          # a later time
    land(scratch_dir, "FR/paris/no2/sensor=7/page=1_0123_20240101T000000Z.json", [(0, 9.0, 9)])
    land(scratch_dir, "FR/paris/no2/sensor=8/page=1_0123_20240101T000000Z.json", [])
    land(scratch_dir, "FR/paris/_manifest_0123.json", [(5, 5.0, 5)])
    land(scratch_dir, "FR/paris/no2/notes.json", [(5, 5.0, 5)])
    with open(f"{scratch_dir}/bronze/openaq/v3/eu27/FR/paris/no2/sensor=8/page=2_0123_20240101T000000Z.json", "w") as file:
        file.write('{"results": [{"va')  # made-up file cut short
    rows = landed.import_landed_pages(spark, scratch_dir)
    assert sorted((r["iso2"], r["city_slug"], r["pollutant"], r["sensor_id"], r["hour_utc"].hour, r["value"], r["observed_count"], r["run_id"])
                  for r in rows.collect()) == [
        ("DE", "łodz-a+b", "pm25", 7, 0, 1.0, 1, "0123"), ("DE", "łodz-a+b", "pm25", 7, 1, None, None, "a_b %"),
        ("DE", "łodz-a+b", "pm25", 7, 2, 4.0, 4, "000"), ("FR", "paris", "no2", 7, 0, 9.0, 9, "0123")]
    assert [r["key"].rsplit("/", 1)[1] for r in landed.unreadable_pages(spark, scratch_dir).collect()] == ["page=2_0123_20240101T000000Z.json"]
