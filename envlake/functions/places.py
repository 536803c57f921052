"""Place-name normalization: the match key and folder slug of a place label.

The key is Unicode NFKD, with every combining mark (nonzero canonical combining class) removed,
lowercased and stripped of surrounding Unicode white space. Spark has no NFKD function, so the
key is computed by a vectorized Arrow UDF; callers apply it to distinct labels only and join the
result back, so Python never touches a fact table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envlake.functions.tasks import ship_by_value

ship_by_value(__name__)


def normalize_text(text: str | None) -> str:
    """Match key of one label; a missing label gives the empty string."""
    if text is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.lower().strip()


@F.pandas_udf(T.StringType())
def _place_norm(labels: pd.Series) -> pd.Series:
    """Vectorized ``normalize_text`` over a batch of labels."""
    return labels.map(lambda v: normalize_text(None if v is None or v is pd.NA else v))


# Marked nondeterministic only so that the optimizer never moves a filter on the key (inferred
# from joins on it, such as key <> '' or key IS NOT NULL) below the distinct of labels, which
# would run the Python function on every row instead of once per distinct label. The function
# itself is deterministic; the mark only makes a lost shuffle of the small label side rerun whole.
_place_norm_once = _place_norm.asNondeterministic()


def place_norm(label: Column) -> Column:
    """Match key of a label column; never null."""
    return F.coalesce(_place_norm_once(label), F.lit(""))


def slug(norm: Column) -> Column:
    """Folder slug of a match key: each space becomes a hyphen."""
    return F.replace(norm, F.lit(" "), F.lit("-"))
