"""Weight cleaning and exact summation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALED_BITS = 56
_SCALED_DIGITS = 17


def valid_weight(column: str = "weight") -> Column:
    """Return the weight if positive and finite, else null. NaN is excluded because Spark orders it above infinity."""
    weight = F.col(column)
    return F.when((weight > 0) & (weight < float("inf")), weight)


def weight_scale() -> Column:
    """Return the smallest base-16 exponent that scales a cleaned weight into decimal range; 0 for realistic weights.

    Outlier weights are unbounded. Dividing them by a power of two loses no precision and leaves an integer.
    """
    return F.greatest(F.ceil((F.log2("weight") - _SCALED_BITS) / 4), F.lit(0)).cast(
        "int"
    )


def scaled_weight(decimal_places: int) -> Column:
    """Return the weight divided by ``16 ** weight_scale``, as a decimal.

    Decimal sums don't depend on row order, and a value can be retracted without rounding error.
    """
    return (F.col("weight") / F.pow(16.0, "weight_scale")).cast(
        f"decimal({_SCALED_DIGITS + decimal_places}, {decimal_places})"
    )


def total_weight(decimal_places: int) -> Column:
    """Aggregate ``scaled_kg`` partial sums into kilograms, rounding half up. Only scale 0 has fractional values."""
    scale = F.col("weight_scale")
    scaled_kg = F.col("scaled_kg")
    scale_zero_total = F.round(
        F.sum(F.when(scale == 0, scaled_kg).otherwise(0)), decimal_places
    ).cast("double")
    return scale_zero_total + F.sum(
        F.when(scale > 0, scaled_kg * F.pow(16.0, scale)).otherwise(0)
    )
