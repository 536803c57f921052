"""Decoding of JSON-stat 2.0 cubes, as Spark SQL over a DataFrame of payloads.

A cube lists its dimensions in ``id`` with their lengths in ``size``; ``dimension.<d>.category.index``
maps each code to its position (an object ``{code: pos}`` or an array of codes); ``value`` holds the
cells, as a sparse object from flat offset to number or as a dense array; ``status`` holds flags by
offset. The cell at flat offset o has, along dimension i, position (o div stride_i) mod size_i,
where stride_i is the product of the sizes after i.

Cells are exploded with ``variant_explode``, which reads object and array forms alike; the per-cube
strides and position-to-code maps are computed once per cube, before the explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEAD_SCHEMA = "struct<id:array<string>, size:array<bigint>, status:string, dimension:map<string,struct<category:struct<index:string>>>>"

# Numeric variant types: a cell counts only when its value is a JSON number.
_NUMERIC = "schema_of_variant({c}) RLIKE '^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)'"

# True if a document is complete JSON. The parser alone stops at the end of the first value and accepts whatever
# follows it; in an array, what follows breaks the document or displaces the element after it.
_COMPLETE = ("try_variant_get(try_parse_json(concat('[', {c}, ',\"end of document\"]')), '$[1]', 'string') <=> 'end of document'")

_CUBES_SQL = f"""
SELECT run_id, dataset, ingested_at, v, h.id AS ids, h.size AS sizes, h.status AS status_raw,
       transform(h.size, (s, i) -> aggregate(slice(h.size, i + 2, greatest(size(h.size) - i - 1, 0)),
                                             CAST(1 AS BIGINT), (acc, x) -> acc * x)) AS strides,
       transform(h.id, d -> CASE
            WHEN h.dimension[d].category.index IS NULL THEN NULL
            WHEN ltrim(h.dimension[d].category.index) LIKE '[%' THEN
                 map_from_entries(transform(from_json(h.dimension[d].category.index, 'array<string>'), (x, i) -> struct(i, x)))
            ELSE map_from_entries(transform(map_entries(from_json(h.dimension[d].category.index, 'map<string,int>')),
                                            e -> struct(e.value, e.key)))
       END) AS codes
FROM (SELECT run_id, dataset, ingested_at, try_parse_json(payload) AS v, from_json(payload, '{_HEAD_SCHEMA}') AS h
      FROM {{cubes}})
"""

_CELLS_SQL = f"""
WITH cubes AS ({_CUBES_SQL}),
raw_cells AS (
  SELECT c.run_id, c.dataset, c.ids, c.sizes, c.strides, c.codes, c.status_raw,
         COALESCE(CAST(e.key AS BIGINT), CAST(e.pos AS BIGINT)) AS offset, e.value AS cell
  FROM cubes c, LATERAL variant_explode(variant_get(c.v, '$.value')) e
),
cells AS (
  SELECT run_id, dataset, ids, offset,
         CAST(variant_get(cell, '$', 'double') AS DOUBLE) AS value,
         CASE WHEN status_raw IS NULL THEN NULL
              WHEN ltrim(status_raw) LIKE '[%' THEN try_element_at(from_json(status_raw, 'array<string>'), CAST(offset + 1 AS INT))
              ELSE from_json(status_raw, 'map<string,string>')[CAST(offset AS STRING)] END AS status,
         transform(ids, (d, i) -> codes[i][CAST(pmod(offset div strides[i], sizes[i]) AS INT)]) AS cell_codes
  FROM raw_cells
  WHERE {_NUMERIC.format(c='cell')} AND offset < aggregate(sizes, CAST(1 AS BIGINT), (a, x) -> a * x)
)
SELECT dataset, run_id,
       element_at(map_from_arrays(ids, cell_codes), 'geo') AS geo,
       element_at(map_from_arrays(ids, cell_codes), 'time') AS period,
       map_from_entries(filter(arrays_zip(ids, cell_codes), z -> z.ids NOT IN ('geo', 'time'))) AS dims,
       value, status
FROM cells
"""

_ENVELOPE_SQL = f"""
WITH cubes AS ({_CUBES_SQL}),
counts AS (
  SELECT c.run_id, c.dataset, count(e.value) FILTER (WHERE {_NUMERIC.format(c='e.value')}) AS values_present
  FROM cubes c LEFT JOIN LATERAL variant_explode_outer(variant_get(c.v, '$.value')) e
  GROUP BY c.run_id, c.dataset
)
SELECT c.run_id, c.dataset, c.ingested_at,
       json_object_keys(p.payload) IS NOT NULL AND {_COMPLETE.format(c='p.payload')} AS valid_json,
       c.ids AS dimensions, c.sizes,
       aggregate(c.sizes, CAST(1 AS BIGINT), (a, x) -> a * x) AS cells,
       n.values_present,
       CAST(CASE WHEN c.status_raw IS NULL THEN 0
            WHEN ltrim(c.status_raw) LIKE '[%' THEN size(filter(from_json(c.status_raw, 'array<string>'), x -> x IS NOT NULL))
            ELSE size(json_object_keys(c.status_raw)) END AS BIGINT) AS flags
FROM cubes c JOIN counts n ON c.run_id = n.run_id AND c.dataset = n.dataset
JOIN {{cubes}} p ON c.run_id = p.run_id AND c.dataset = p.dataset
"""


_SHAPE = "struct<id:array<string>, size:array<bigint>, dimension:map<string,struct<category:struct<index:string>>>>"


def is_json(payload: str = "payload") -> Column:
    """True where a payload is one JSON value and nothing else, whatever its form."""
    return F.expr(_COMPLETE.format(c=payload))


def is_json_object(payload: str = "payload") -> Column:
    """True where a payload is one JSON object and nothing else."""
    return F.json_object_keys(payload).isNotNull() & is_json(payload)


def has_cube_shape(payload: str = "payload") -> Column:
    """True where a payload names its dimensions, has a size for each, and an index for every dimension."""
    head = F.from_json(payload, _SHAPE)
    ids, sizes = head["id"], head["size"]
    indexed = F.forall(ids, lambda d: head["dimension"][d]["category"]["index"].isNotNull())
    return F.coalesce((F.size(ids) == F.size(sizes)) & indexed, F.lit(False))


def cube_cells(cubes: DataFrame) -> DataFrame:
    """(dataset, run_id, geo, period, dims, value, status): one row per numeric cell.

    ``cubes`` holds valid payloads (run_id, dataset, ingested_at, payload).
    """
    return cubes.sparkSession.sql(_CELLS_SQL, cubes=cubes)


def cube_envelopes(cubes: DataFrame) -> DataFrame:
    """Envelope of each cube: dimensions, sizes, cells, numeric values and flags; nulls when the
    payload is not a JSON object."""
    spark = cubes.sparkSession
    env = spark.sql(_ENVELOPE_SQL, cubes=cubes)
    cols = ["dimensions", "sizes", "cells", "values_present", "flags"]
    return env.select(
        "run_id", "dataset", "valid_json",
        *[F.when(F.col("valid_json"), F.col(c)).alias(c) for c in cols],
    )
