"""Predict a shipment's transit time and failure risk from features known at ship time.

Both models are L2-regularised regressions. Shipments with identical features and outcome are first
aggregated into one weighted example, so the cost per iteration does not scale with shipment count.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import REPAIRED_TRANSIT_DAYS, transit_days
from waybill.functions.statuses import is_delivered, is_failed, is_pending
from waybill.plans.gold import filter_has_ship_date
from waybill.sources.scratch import materialize

_RISK_FEATURES = ["carrier_name", "warehouse_id", "region", "weight_class", "unweighed"]
# Weekends affect transit time, but not failure risk.
_TRANSIT_FEATURES = [*_RISK_FEATURES, "weekday"]
_NUM_HASHED_FEATURES = 1 << 14
# L2 penalty on the total loss. Shrinks the coefficients of carriers and warehouses with few shipments.
_RIDGE_PENALTY = 5.0
_FIT_PARAMS = {
    "weightCol": "n",
    "standardization": False,
    "maxIter": 1_000,
    "tol": 1e-4,
}


def predict_transit(
    gold: DataFrame,
    training_cutoff: date,
    n_weight_buckets: int = 11,
    cap_quantile: float = 0.99,
) -> DataFrame:
    """Train on unrepaired deliveries shipped before the cutoff; return predicted_days for other dated shipments.

    Weights in kilograms are binned into ``n_weight_buckets`` log2 buckets, plus an overflow bucket for
    outliers such as weights in grams. Labels above the ``cap_quantile`` quantile, such as those from
    dates a year off, are capped at that quantile; 1 disables capping.
    """
    actual_days = F.when(is_delivered() & ~F.col("repaired"), transit_days())
    train_df, predict_df = _split_train_predict(
        gold, _TRANSIT_FEATURES, actual_days, training_cutoff, n_weight_buckets
    )
    quantile = F.percentile("label", cap_quantile, frequency=F.col("n"))
    n, min_label, label_cap = train_df.agg(F.sum("n"), F.min("label"), quantile).first()
    if min_label == label_cap:
        predicted = predict_df.withColumn(
            "prediction", F.lit(min_label if n else float(REPAIRED_TRANSIT_DAYS))
        )
    else:
        capped = train_df.withColumn("label", F.least("label", F.lit(label_cap)))
        predicted = _fit_until_converged(
            LinearRegression(
                regParam=_RIDGE_PENALTY / n, solver="l-bfgs", **_FIT_PARAMS
            ),
            capped,
        ).transform(predict_df)
    return predicted.selectExpr(
        "shipment_id",
        "outcome AS actual_days",
        "greatest(prediction, 0) AS predicted_days",
    )


def predict_failure(
    gold: DataFrame, training_cutoff: date, n_weight_buckets: int = 11
) -> DataFrame:
    """Train on non-pending shipments shipped before the cutoff; return the failure risk of other dated shipments.

    See ``predict_transit`` for ``n_weight_buckets``.
    """
    train_df, predict_df = _split_train_predict(
        gold,
        _RISK_FEATURES,
        F.when(~is_pending(), is_failed()),
        training_cutoff,
        n_weight_buckets,
    )
    n, n_failed = train_df.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum(F.col("n") * F.col("label")))
    ).first()
    if n_failed in (0, n):
        scored = predict_df.withColumn("risk", F.lit((n_failed + 1) / (n + 2)))
    else:
        model = _fit_until_converged(
            LogisticRegression(regParam=_RIDGE_PENALTY / n, **_FIT_PARAMS), train_df
        )
        scored = model.transform(predict_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.selectExpr("shipment_id", "outcome AS failed", "risk")


def _fit_until_converged(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit the estimator, raising ``ArithmeticError`` if it reaches the iteration limit."""
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise ArithmeticError(
            f"the fit did not reach its tolerance in {estimator.getMaxIter()} iterations"
        )
    return model


def _split_train_predict(
    gold: DataFrame,
    feature_cols: list[str],
    outcome: Column,
    training_cutoff: date,
    n_weight_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted training examples, and all other dated shipments with their ``outcome``.

    Feature hashing needs no vocabulary and handles null and unseen carriers and warehouses.
    """
    featurised = filter_has_ship_date(gold).withColumns(
        {
            "outcome": outcome,
            "is_training": outcome.isNotNull() & (F.col("ship_date") < training_cutoff),
            "weekday": F.weekday("ship_date").cast("string"),
            "weight_class": F.width_bucket(
                F.log2("weight"), F.lit(0), F.lit(n_weight_buckets), n_weight_buckets
            ),
            "unweighed": F.col("weight").isNull().cast("double"),
        }
    )
    shipments = materialize(
        featurised.select("shipment_id", "outcome", "is_training", *feature_cols),
        "features",
    )
    label = F.col("outcome").cast("double").alias("label")
    examples = (
        shipments.where("is_training")
        .groupBy(*feature_cols, label)
        .agg(F.count("*").alias("n"))
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(materialize(examples, "examples")), hasher.transform(
        shipments.where("NOT is_training")
    )
