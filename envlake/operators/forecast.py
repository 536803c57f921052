"""One-day-ahead forecasts of daily means, each made from earlier days only.

A series is smoothed at several speeds at once, from the mean of all days so far to the last day alone. The forecast
of a day is the level whose own forecasts have been best until then, so calm and jumpy series each get their speed
without a look at later days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from envlake.functions.tasks import ship_by_value
from envlake.operators.air_stats import SERIES

ship_by_value(__name__)

# Share of a new day in a smoothed level. No level takes less of a day than the mean of all days does.
SPEEDS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0)
LEARNING_SHARE = 0.8


def one_step_forecasts(means: np.ndarray) -> np.ndarray:
    """Forecasts of the second value and every later one, and of the value after the last."""
    speeds = np.array(SPEEDS)
    levels, errors, forecasts = np.full(len(speeds), means[0]), np.zeros(len(speeds)), []
    for seen, mean in enumerate([*means[1:], np.nan], 1):
        forecasts.append(levels[errors.argmin()])
        errors += np.abs(levels - mean)
        levels += np.maximum(speeds, 1 / (seen + 1)) * (mean - levels)
    return np.maximum(forecasts, 0)


def next_day_forecasts(daily: DataFrame, learning_share: float = LEARNING_SHARE) -> DataFrame:
    """(iso2, city, pollutant, day, predicted, actual) from daily means per series.

    A row for each day after the first `learning_share` of a series' days that has an earlier day, with its mean as
    ``actual``, and one for the calendar day after the last, with ``actual`` null. A series has at most one row per day
    of the study range, so one fits into a task.
    """
    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        first = max(1, int(len(series) * learning_share + 1e-9))
        predicted = one_step_forecasts(series["mean"].to_numpy(float))[first - 1:]
        days = [*series["day"][first:], series["day"].iloc[-1] + dt.timedelta(days=1)]
        return pd.DataFrame({**{c: series[c].iloc[0] for c in SERIES}, "day": days, "predicted": predicted,
                             "actual": pd.array([*series["mean"][first:], None], "Float64")})

    schema = "iso2 string, city string, pollutant string, day date, predicted double, actual double"
    return daily.select(*SERIES, "day", "mean").groupBy(*SERIES).applyInPandas(forecast, schema)
