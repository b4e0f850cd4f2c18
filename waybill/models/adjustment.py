"""Compare carriers using a two-way fixed effects model of transit time by carrier and warehouse.

Shipments are first aggregated to one row per lane, a (carrier, warehouse) pair. Given the carrier
effects, the optimal warehouse effects are simple means, so only the carrier effects are solved for.

The solver starts from the unadjusted carrier means and applies the minimum-norm correction, weighted
by shipment count. This preserves the mean of each connected component of carriers, so the warehouse
effects in each component average zero, which makes the solution unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.plans.gold import filter_delivered
from waybill.sources.scratch import materialize

_TOLERANCE = 1e-11
# In exact arithmetic, one iteration per carrier would always be enough.
_MAX_STEPS_PER_CARRIER = 10


def adjusted_transit(gold_df: DataFrame) -> DataFrame:
    """Return each carrier's mean transit time and its least-squares estimate adjusted for warehouse effects."""
    delivered_df = filter_delivered(gold_df).dropna(
        subset=["carrier_name", "warehouse_id"]
    )
    aggs = F.count("*").alias("n"), F.sum("transit_days").alias("days")
    lanes_df = materialize(
        delivered_df.groupBy("carrier_name", "warehouse_id").agg(*aggs), "lanes"
    )
    carriers_df = lanes_df.groupBy("carrier_name").agg(
        F.sum("n").alias("n_shipments"), (F.sum("days") / F.sum("n")).alias("avg_days")
    )
    solution_df = _solve_conjugate_gradient(
        lanes_df,
        materialize(carriers_df.withColumn("term", F.col("avg_days")), "carrier-terms"),
    )
    return solution_df.select(
        *carriers_df.columns, F.col("term").alias("adjusted_days")
    )


def _solve_conjugate_gradient(lanes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Solve for ``term`` by preconditioned conjugate gradient, storing each vector as a column of ``state_df``.

    This variant (Chronopoulos and Gear, 1989) computes both inner products together, so each
    iteration needs only one write and one small aggregation.
    """
    n_carriers = state_df.count()
    if n_carriers == 0:
        return state_df
    term, residual, direction, effect, response = map(
        F.col, ("term", "residual", "direction", "effect", "response")
    )
    scaled_residual = residual / F.col("n_shipments")
    inner_products = [
        F.sum(value)
        for value in (
            residual * scaled_residual,
            response * scaled_residual,
            F.col("n_shipments") * term**2,
        )
    ]

    state_df = materialize(
        _with_centred_total(
            state_df, lanes_df, "residual", F.col("days") - F.col("n") * term
        ),
        "residuals",
    )
    state_df = state_df.withColumns({"direction": F.lit(0.0), "effect": F.lit(0.0)})
    alpha, prev_residual_sq = 1.0, float("inf")
    for _ in range(_MAX_STEPS_PER_CARRIER * n_carriers):
        state_df = materialize(
            _with_centred_total(
                state_df, lanes_df, "response", F.col("n") * scaled_residual
            ),
            "carrier-terms",
        )
        residual_sq, curvature, solution_sq = state_df.agg(*inner_products).first()
        if residual_sq <= solution_sq * _TOLERANCE**2:
            return state_df
        beta = residual_sq / prev_residual_sq
        alpha = residual_sq / (curvature - beta * residual_sq / alpha)
        prev_residual_sq = residual_sq
        state_df = (
            state_df.withColumns(
                {
                    "direction": scaled_residual + beta * direction,
                    "effect": response + beta * effect,
                }
            )
            .withColumns(
                {
                    "term": term + alpha * direction,
                    "residual": residual - alpha * effect,
                }
            )
            .drop("response")
        )
    raise ArithmeticError("the carrier terms did not converge")


def _with_centred_total(
    carriers_df: DataFrame, lanes_df: DataFrame, output_col: str, lane_total: Column
) -> DataFrame:
    """Add each carrier's sum of ``lane_total``, after subtracting the warehouse mean from every shipment.

    Each window partition has at most one row per carrier, regardless of the warehouse's shipment volume.
    """
    warehouse_window = Window.partitionBy("warehouse_id")
    demeaned = lane_total - F.col("n") * F.sum(lane_total).over(
        warehouse_window
    ) / F.sum("n").over(warehouse_window)
    joined_df = lookup(
        lanes_df, carriers_df, "carrier_name", spread_by="warehouse_id"
    ).withColumn(output_col, demeaned)
    return joined_df.groupBy(carriers_df.columns).agg(
        F.sum(output_col).alias(output_col)
    )
