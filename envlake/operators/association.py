"""Least squares with an intercept per country, from sums that Spark gathers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.functions.tasks import ship_by_value
from envlake.operators.common import broadcast_if_small

ship_by_value(__name__)

OUTCOMES = ["C33_C34", "J00-J99", "I00-I99"]  # causes of death, as standardised rates of hlth_cd_asdr2
# Each factor's dataset and the codes that pick one value per country and year.
FACTORS = {
    "pm25_emissions": ("env_air_emis", {"unit": "T", "airpol": "PM2_5"}),
    "gdp": ("nama_10_pc", {"unit": "CP_EUR_HAB", "na_item": "B1GQ"}),
    "gini": ("ilc_di12", {"unit": "COEF", "indic_il": "GINI"}),
    "poverty": ("ilc_li02", {"unit": "PC", "indic_il": "LI_R_MD60"}),
}
RESULT = "outcome string, factor string, observations bigint, countries bigint, coefficient double, std_error double"
_COLLINEAR = 1e-10  # smallest eigenvalue of the factors' correlations that still gives unique coefficients


def within_country_fit(cross: np.ndarray, observations: int, countries: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors from within-country cross-products, the outcome's in the first row and column.

    None if they are not unique or no degree of freedom is left."""
    free, spread = observations - countries - (len(cross) - 1), np.sqrt(np.diag(cross)[1:])
    if free <= 0 or (spread == 0).any():
        return None
    correlations = cross[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEAR:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(spread, spread)
    coefficients = inverse @ cross[1:, 0]
    variance = max(cross[0, 0] - coefficients @ cross[1:, 0], 0) / free
    return coefficients, np.sqrt(variance * np.diag(inverse))


def associations(observations: DataFrame, outcomes: list[str], factors: list[str]) -> DataFrame:
    """A row per outcome and factor: least squares of `value` on the factors with an intercept per country.

    `observations` has outcome, iso2, value and the factors, none of them null. Outcomes without any have zeros and nulls."""
    pairs = list(combinations_with_replacement(range(len(factors) + 1), 2))
    columns = ["value", *factors]
    cross = [(F.covar_pop(columns[i], columns[j]) * F.count("*")).alias(f"c{i}_{j}") for i, j in pairs]
    sums = observations.groupBy("outcome", "iso2").agg(F.count("*").alias("n"), *cross)
    totals = sums.groupBy("outcome").agg(F.sum("n").alias("observations"), F.count("*").alias("countries"),
                                         *[F.sum(f"c{i}_{j}").alias(f"c{i}_{j}") for i, j in pairs])
    asked = observations.sparkSession.createDataFrame([(outcome,) for outcome in outcomes], "outcome string")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                fit, n, k = None, 0, 0
                if row["observations"] > 0:
                    matrix = np.zeros((len(columns), len(columns)))
                    for i, j in pairs:
                        matrix[i, j] = matrix[j, i] = row[f"c{i}_{j}"]
                    n, k = int(row["observations"]), int(row["countries"])
                    fit = within_country_fit(matrix, n, k)
                coefficients, errors = fit if fit else ([None] * len(factors),) * 2
                yield pd.DataFrame({"outcome": row["outcome"], "factor": factors, "observations": n, "countries": k,
                                    "coefficient": pd.array(coefficients, "Float64"), "std_error": pd.array(errors, "Float64")})

    return asked.join(F.broadcast(totals), "outcome", "left").mapInPandas(solve, RESULT)  # a row per outcome


def adjusted_health_association(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """How death rates move with fine-particle emissions within EU countries, income, inequality and poverty held equal."""
    eu = countries.where("eu_member").select(F.col("eurostat_geo").alias("geo"), "iso2")
    annual = cells.where(F.col("dims")["freq"] == "A").join(broadcast_if_small(eu), "geo")

    def coded(dataset: str, codes: dict[str, str]) -> DataFrame:
        rows = annual.where(F.col("dataset") == dataset)
        for dimension, code in codes.items():
            rows = rows.where(F.col("dims")[dimension] == code)
        return rows

    deaths = coded("hlth_cd_asdr2", {"unit": "RT"}).select(F.col("dims")["icd10"].alias("outcome"), "iso2", "period", "value")
    observations = deaths.where(F.col("outcome").isin(OUTCOMES))
    for factor, (dataset, codes) in FACTORS.items():
        observations = observations.join(coded(dataset, codes).select("iso2", "period", F.col("value").alias(factor)), ["iso2", "period"])
    return associations(observations, OUTCOMES, list(FACTORS))
