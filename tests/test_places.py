"""Place normalization and the matching of stations to target cities."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from envlake.functions.places import normalize_text
from envlake.operators import places


def test_normalize_examples():
    # Accents, full-width letters, case, padding, null.
    assert normalize_text("München") == "munchen"
    assert normalize_text("București") == "bucuresti"
    assert normalize_text("Ｒoma") == "roma"
    assert normalize_text("KRAKÓW\t") == "krakow"
    assert normalize_text(None) == ""
    # Letters without a decomposition stay.
    assert normalize_text("Łódź") == "łodz"
    assert normalize_text("København") == "københavn"
    assert normalize_text("Straße") == "straße"
    # Inner white space is kept.
    assert normalize_text("  Den  Haag \n") == "den  haag"


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_normalize_is_idempotent_and_matches_unicodedata(text):
    n = normalize_text(text)
    assert normalize_text(n) == n
    expected = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower().strip()
    assert n == expected


def test_udf_equals_python(spark):
    labels = ["München", "  Praha ", None, "Ｗien", "Αθήνα", "Berlin Mitte", "́"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    rows = places.normalize_labels(df).collect()
    got = {r.label: (r.place_norm, r.slug) for r in rows}
    for x in labels:
        assert got[x][0] == normalize_text(x)
        assert got[x][1] == normalize_text(x).replace(" ", "-")


def _cities(spark):
    return spark.createDataFrame(
        [(1, "DE", "Berlin", 1, None), (2, "DE", "Munich", 2, ["München", "Muenchen", "munchen ", "Munchen"]),
         (3, "AT", "Vienna", 1, ["Wien"]), (4, "DE", "Hamburg", 3, None), (5, "DE", "Cologne", 4, ["Köln"])],
        "city_id bigint, iso2 string, city string, city_rank int, aliases array<string>")


def _stations(spark, rows):
    return spark.createDataFrame(
        [(i, iso, loc, name, i) for i, (iso, loc, name) in enumerate(rows)],
        "location_id bigint, iso2 string, locality string, name string, location_ord bigint")


def test_top_cities_caps(spark):
    got = {(r.iso2, r.city, r.city_pos) for r in places.top_cities(_cities(spark)).collect()}
    assert got == {("DE", "Berlin", 1), ("DE", "Munich", 2), ("DE", "Hamburg", 3), ("AT", "Vienna", 1)}


def test_city_keys_deduplicate_spellings(spark):
    keys = places.city_keys(_cities(spark)).where(F.col("city") == "Munich").collect()
    assert sorted(r.place_norm for r in keys) == ["muenchen", "munchen", "munich"]


def test_resolve_locality_fallbacks(spark):
    st_df = _stations(spark, [("DE", None, "Berlin"), ("DE", "", "Berlin"), ("DE", " ", "Berlin"),
                              ("DE", "Mitte", "Berlin"), ("DE", None, None), ("DE", "", "")])
    got = {r.location_id: r.label for r in places.resolve_locality(st_df).collect()}
    assert got == {0: "Berlin", 1: "Berlin", 2: " ", 3: "Mitte"}


def test_match_cities_edge_cases(spark):
    cities = _cities(spark)
    st_df = _stations(spark, [
        ("DE", None, "Berlin"),          # 0 null locality falls back to name: Berlin
        ("DE", "", "Berlin"),            # 1 empty locality falls back: Berlin
        ("DE", " ", "Berlin"),           # 2 a blank locality does not fall back: no match
        ("DE", "Mitte", "Berlin"),       # 3 no match
        ("DE", "München", None),         # 4 Munich, exactly once despite four alias spellings
        ("DE", "Wien", None),            # 5 Vienna's alias in another country: no match
        ("DE", "Berlin Mitte", None),    # 6 no fuzzy matching
        ("AT", "Ｗien\t", None),     # 7 full-width first letter and a tab: Vienna
        ("DE", "Köln", None),            # 8 Cologne is not among the selected cities
    ])
    selected = places.top_cities(cities)
    got = sorted((r.location_id, r.city) for r in places.match_cities(st_df, selected, places.city_keys(cities)).collect())
    assert got == [(0, "Berlin"), (1, "Berlin"), (4, "Munich"), (7, "Vienna")]
