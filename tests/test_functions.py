"""ISO weeks, object keys and JSON-stat decoding."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from envlake.functions.jsonstat import cube_cells, cube_envelopes
from envlake.functions.keys import hourly_object_key, parse_hourly_object_key
from envlake.operators.silver import latest_valid_cubes
from envlake.sources.tables import Tables
from tests.conftest import data_dir


def test_object_key_round_trip(spark):
    rows = [("DE", "berlin", "pm25", 2000000000, 3, "a0_b_c", dt.datetime(2024, 1, 14, 6, 3, 41)),
            ("RO", "bucuresti", "no2", 7, 1, "local", dt.datetime(2026, 12, 27, 0, 0, 0))]
    df = spark.createDataFrame(rows, "iso2 string, slug string, pol string, sid bigint, page int, run string, at timestamp")
    key = hourly_object_key(F.col("iso2"), F.col("slug"), F.col("pol"), F.col("sid"), F.col("page"), F.col("run"), F.col("at"))
    out = df.select(key.alias("k"), parse_hourly_object_key(key).alias("p")).collect()
    assert out[0].k == "bronze/openaq/v3/eu27/DE/berlin/pm25/sensor=2000000000/page=3_a0_b_c_20240114T060341Z.json"
    for r, src in zip(out, rows):
        p = r.p
        assert (p.iso2, p.city_slug, p.pollutant, p.sensor_id, p.page, p.run_id, p.landed_at) == src


def _decode(payload: str):
    """Plain-Python decoding of a JSON-stat cube, cell by cell."""
    doc = json.loads(payload)
    ids, sizes = doc["id"], doc["size"]
    codes = []
    for d in ids:
        idx = doc["dimension"][d]["category"]["index"]
        codes.append({i: c for i, c in enumerate(idx)} if isinstance(idx, list) else {p: c for c, p in idx.items()})
    values = doc.get("value")
    entries = (list(enumerate(values)) if isinstance(values, list) else [(int(k), v) for k, v in values.items()])
    status = doc.get("status") or {}
    out = set()
    for off, v in entries:
        if not isinstance(v, (int, float)) or isinstance(v, bool):
            continue
        pos, rest = [], off
        for s in reversed(sizes):
            pos.append(rest % s)
            rest //= s
        pos.reverse()
        c = {d: codes[i].get(pos[i]) for i, d in enumerate(ids)}
        st = status[off] if isinstance(status, list) and off < len(status) else (
            status.get(str(off)) if isinstance(status, dict) else None)
        dims = tuple(sorted((k, x) for k, x in c.items() if k not in ("geo", "time")))
        out.add((c.get("geo"), c.get("time"), dims, round(float(v), 6), st))
    return out


def _cells(spark, payloads):
    df = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), f"d{i}", p) for i, p in enumerate(payloads)],
                               "run_id string, ingested_at timestamp, dataset string, payload string")
    return {(r.dataset, r.geo, r.period, tuple(sorted(r.dims.items())), round(r.value, 6), r.status)
            for r in cube_cells(df).collect()}


def test_cube_offsets_object_and_array_forms(spark):
    # Unit [NR] x geo [DE, PL] x time [2021, 2022, 2023]; values at offsets 0, 2 and 4.
    sparse = json.dumps({"id": ["unit", "geo", "time"], "size": [1, 2, 3],
                         "dimension": {"unit": {"category": {"index": {"NR": 0}}},
                                       "geo": {"category": {"index": ["DE", "PL"]}},
                                       "time": {"category": {"index": {"2021": 0, "2022": 1, "2023": 2}}}},
                         "value": {"0": 1.5, "2": 3, "4": 7.25, "5": "x"}, "status": {"2": "p"}})
    dense = json.dumps({"id": ["unit", "geo", "time"], "size": [1, 2, 3],
                        "dimension": {"unit": {"category": {"index": ["NR"]}},
                                      "geo": {"category": {"index": {"DE": 0, "PL": 1}}},
                                      "time": {"category": {"index": ["2021", "2022", "2023"]}}},
                        "value": [1.5, None, 3, None, 7.25, None], "status": [None, None, ":"]})
    got = _cells(spark, [sparse, dense])
    assert {(g, p) for d, g, p, *_ in got if d == "d0"} == {("DE", "2021"), ("DE", "2023"), ("PL", "2022")}
    assert got == {("d0", *c) for c in _decode(sparse)} | {("d1", *c) for c in _decode(dense)}


def test_cubes_of_the_tables_match_plain_decoding(spark):
    cubes = latest_valid_cubes(Tables(spark, data_dir("sf0.01")).eurostat_cubes)
    payloads = {r.dataset: r.payload for r in cubes.collect()}
    got = {}
    for r in cube_cells(cubes).collect():
        got.setdefault(r.dataset, set()).add((r.geo, r.period, tuple(sorted(r.dims.items())), round(r.value, 6), r.status))
    for name, payload in payloads.items():
        assert got.get(name, set()) == _decode(payload), name


def test_envelopes_of_invalid_and_valid_documents(spark):
    good = json.dumps({"id": ["geo", "time"], "size": [2, 2], "value": {"0": 1, "3": 2.5, "1": None},
                       "status": {"0": "c", "3": ":"},
                       "dimension": {"geo": {"category": {"index": ["AT", "BE"]}},
                                     "time": {"category": {"index": ["2020", "2021"]}}}})
    df = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), "ok", good), ("r", dt.datetime(2024, 1, 1), "bad", good[:40])],
                               "run_id string, ingested_at timestamp, dataset string, payload string")
    got = {r.dataset: r for r in cube_envelopes(df).collect()}
    assert got["ok"].valid_json and got["ok"].cells == 4 and got["ok"].values_present == 2 and got["ok"].flags == 2
    assert got["ok"].dimensions == ["geo", "time"] and got["ok"].sizes == [2, 2]
    assert not got["bad"].valid_json and got["bad"].cells is None
