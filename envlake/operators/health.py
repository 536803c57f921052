"""WHO and ECDC refinements and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.common import latest_run, latest_run_overall
from envlake.operators.silver import filter_eu_yearly

WHO_SERIES = ["indicator_code", "iso2", "breakdown"]


def indicator_envelopes(who: DataFrame, countries: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Each indicator's current EU yearly records nested under its code, ordered by record_id.

    Indicators without rows or kept records get an empty array. A group is one indicator's
    records of one run, the size of the document stored for it.
    """
    codes = seeds.WHO_INDICATORS if indicators is None else indicators
    spark = who.sparkSession
    code_df = spark.createDataFrame([(c,) for c in codes], "indicator_code string")
    kept = filter_eu_yearly(latest_run(who, ["indicator_code"]), countries)
    rec = F.struct("record_id", "spatial_dim", "time_dim", "numeric_value")
    nested = kept.groupBy("indicator_code").agg(F.array_sort(F.collect_list(rec)).alias("records"))
    empty = F.array().cast("array<struct<record_id:bigint,spatial_dim:string,time_dim:int,numeric_value:double>>")
    return (F.broadcast(code_df).join(nested, "indicator_code", "left")
            .select("indicator_code", F.coalesce("records", empty).alias("records")))


def health_trends(silver_who_rows: DataFrame) -> DataFrame:
    """Year-on-year change and the series' least-squares slope of value on year.

    A series is (indicator, country, breakdown); its rows are years, so the window is small.
    """
    w_all = Window.partitionBy(*WHO_SERIES)
    w_ord = w_all.orderBy("year")
    prev_year, prev_val = F.lag("year").over(w_ord), F.lag("value").over(w_ord)
    n = F.count("value").over(w_all)
    slope = F.when(n >= 2, F.regr_slope(F.col("value"), F.col("year").cast("double")).over(w_all))
    return silver_who_rows.select(
        "indicator_code", "iso2", "breakdown", "year", "value",
        F.when(prev_year == F.col("year") - 1, F.col("value") - prev_val).alias("yoy_change"),
        slope.alias("slope"),
    )


def who_fact_history(who: DataFrame) -> DataFrame:
    """Versions of each WHO fact's value across the runs that hold it, with validity intervals.

    Copies of a (record_id, run_id) are folded first; a fact's runs are at most the number of
    landing runs, which bounds each window.
    """
    per_run = (who.groupBy("record_id", "run_id")
               .agg(F.max("ingested_at").alias("ingested_at"), F.first("numeric_value").alias("numeric_value"),
                    F.first("indicator_code").alias("indicator_code")))
    w = Window.partitionBy("record_id").orderBy("ingested_at", "run_id")
    flagged = per_run.select(
        "*", F.row_number().over(w).alias("_rn"), F.lag("numeric_value").over(w).alias("_prev"))
    changed = flagged.where((F.col("_rn") == 1) | ~F.col("_prev").eqNullSafe(F.col("numeric_value")))
    return changed.select(
        "record_id", "indicator_code", "numeric_value", F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def weekly_covid_trends(silver_ecdc_rows: DataFrame) -> DataFrame:
    """Week-on-week change (against the row exactly 7 days earlier) and four-week means of the
    non-null counts over the 21 days up to each week."""
    day = F.unix_date("week_start")
    w_ord = Window.partitionBy("iso2").orderBy(day)
    w_4 = w_ord.rangeBetween(-21, 0)
    prev_day = F.lag(day).over(w_ord)
    adjacent = prev_day == day - 7
    return silver_ecdc_rows.select(
        "iso2", "week_start", "cases", "deaths",
        F.when(adjacent, F.col("cases") - F.lag("cases").over(w_ord)).alias("cases_change"),
        F.when(adjacent, F.col("deaths") - F.lag("deaths").over(w_ord)).alias("deaths_change"),
        F.avg("cases").over(w_4).alias("cases_4wk_mean"),
        F.avg("deaths").over(w_4).alias("deaths_4wk_mean"),
    )


def ecdc_cumulative_check(ecdc: DataFrame) -> DataFrame:
    """Weeks of the latest run whose cumulative count differs from the running sum of weekly
    counts (null counted as 0) of the series (country, indicator), both trimmed and lowercased."""
    current = latest_run_overall(ecdc).distinct()
    rows = current.select(
        F.lower(F.trim("country")).alias("country"), F.lower(F.trim("indicator")).alias("indicator"),
        "year_week", "weekly_count", "cumulative_count",
    )
    w = Window.partitionBy("country", "indicator").orderBy("year_week").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("running_sum", F.sum(F.coalesce("weekly_count", F.lit(0))).over(w))
            .where(~F.col("running_sum").eqNullSafe(F.col("cumulative_count")))
            .select("country", "indicator", "year_week", "running_sum", "cumulative_count"))
