"""A short-term forecast of daily shipments per region."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import explode_date_range
from waybill.sources.scratch import materialize

_IRLS_ITERATIONS = 200


def forecast_volume(
    gold_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Return forecast and actual shipments per region for ``horizon_days`` days from ``start_date``.

    The forecast is the product of the network-wide weekly volume trend, the weekday's share of the week
    and the region's share of the network; a single region's trend is mostly noise. The model is fitted
    only on the history before ``start_date``, with weights that halve every ``half_life_weeks``.
    """
    valid_df = gold_df.dropna(subset=["region", "ship_date"])
    daily_df = materialize(
        valid_df.groupBy("region", "ship_date").agg(F.count("*").alias("n")),
        "daily-volume",
    )
    offset = F.datediff("ship_date", F.lit(start_date))
    history_df = daily_df.withColumn("offset", offset).where(offset < 0)

    weighted_count = F.col("n") * F.pow(2.0, F.floor(offset / 7) / half_life_weeks)
    regions_df = history_df.groupBy("region").agg(
        F.sum(weighted_count).alias("weighted")
    )
    factors = F.lit(
        _day_factors(_network_volume_by_week(history_df), horizon_days, half_life_weeks)
    )
    calendar_df = regions_df.withColumn(
        "ship_date",
        explode_date_range(start_date, start_date + timedelta(days=horizon_days - 1)),
    )
    return calendar_df.join(daily_df, ["region", "ship_date"], "left").select(
        "region",
        "ship_date",
        F.zeroifnull("n").alias("actual_shipments"),
        (F.col("weighted") * F.get(factors, offset)).alias("forecast_shipments"),
    )


def _network_volume_by_week(history_df: DataFrame) -> np.ndarray:
    """Collect network-wide daily shipments into an (n_weeks, 7) array, whose size is bounded by the date range."""
    offsets, counts = (
        column.to_numpy()
        for column in history_df.groupBy("offset").sum("n").toArrow().columns
    )
    totals = np.zeros(-7 * (offsets.min(initial=-1) // 7))
    totals[offsets] = counts
    return totals.reshape(-1, 7)


def _day_factors(
    volume_by_week: np.ndarray, horizon_days: int, half_life_weeks: float
) -> list[float]:
    """Return each forecast day's expected shipments per unit of weighted historical volume."""
    week_offsets = np.arange(-len(volume_by_week), 0)
    weights = 2 ** (week_offsets / half_life_weeks)
    weekday_totals = weights @ volume_by_week
    if weekday_totals.sum() < np.finfo(float).eps:
        return [0.0] * horizon_days
    level, slope = _fit_median_regression(
        week_offsets + 1, volume_by_week.sum(axis=1), weights
    )
    weekly_forecast = np.maximum(level + slope * (np.arange(horizon_days) // 7 + 1), 0)
    return (
        np.resize(weekday_totals, horizon_days)
        * weekly_forecast
        / weekday_totals.sum() ** 2
    ).tolist()


def _fit_median_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the intercept and slope that minimize weighted absolute error.

    Unlike least squares, this is robust to outliers such as a peak week.
    """
    design = np.column_stack([np.ones(len(x)), x])
    abs_residuals = np.ones(len(x))
    for _ in range(_IRLS_ITERATIONS):
        scale = np.sqrt(weights / abs_residuals)
        coefficients = np.linalg.lstsq(design * scale[:, None], y * scale)[0]
        abs_residuals = np.maximum(np.abs(y - design @ coefficients), 1e-9)
    return coefficients
