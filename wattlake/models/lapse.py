"""Customer lapse (churn) prediction: the risk of no purchases within a given horizon."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from wattlake.models.classifier import add_probability
from wattlake.operators.transactions import named_sales
from wattlake.sources.dated_table import date_span
from wattlake.sources.scratch import materialize


def score(
    transactions: DataFrame,
    customers: DataFrame,
    horizon: int = 14,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each customer's probability of no purchases in the `horizon` days after `cutoff`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cutoff. The cutoff defaults to one horizon before the last load, so that `lapsed` holds the
    observed outcome.
    """
    cutoff = cutoff or date_span(transactions)[1] - timedelta(horizon)
    snapshot_dates = {"earlier": cutoff - timedelta(horizon), "now": cutoff}
    registrations = customers.groupBy("nombre").agg(
        F.min("load_date").alias("registered_on")
    )
    customer_features = materialize(
        named_sales(transactions)
        .groupBy(col("nombre_entidad").alias("nombre"), "load_date")
        .agg(count("*").alias("sales"))
        .groupBy("nombre")
        .agg(
            *[
                _aggregate_purchase_features(as_of, horizon).alias(name)
                for name, as_of in snapshot_dates.items()
            ]
        )
        .join(registrations, "nombre")
    )
    training_snapshot, scoring_snapshot = (
        customer_features.filter(col("registered_on") <= as_of)
        .select("nombre", f"{name}.*")
        .filter(col("past_sales") > 0)
        .withColumn("features", array_to_vector(col("features")))
        for name, as_of in snapshot_dates.items()
    )
    training_data = training_snapshot.withColumnRenamed("lapsed", "label")
    scored = add_probability(
        scoring_snapshot, training_data, "lapse_probability", regParam=0.001, maxIter=30
    )
    return scored.drop("features")


def _aggregate_purchase_features(as_of: date, horizon: int) -> Column:
    """Aggregate a customer's purchase days into point-in-time features and a `lapsed` label.

    The features use rates and fixed windows, so they are comparable across history lengths.
    """
    days_ago = datediff(lit(as_of), "load_date")
    is_past = days_ago >= 0
    active_days = count_if(is_past)
    recency = F.min(when(is_past, days_ago))
    tenure = F.max(days_ago)
    purchase_rate = active_days / (greatest(tenure, lit(0)) + horizon)
    features = array(
        log(purchase_rate),
        exp(-purchase_rate * horizon),
        log1p(recency),
        log1p(recency * purchase_rate),
        log1p(count_if(days_ago.between(0, horizon - 1))),
        log1p(count_if(days_ago.between(0, 2 * horizon - 1))),
    )
    return struct(
        F.sum(when(is_past, col("sales"))).alias("past_sales"),
        recency.alias("days_since_sale"),
        (count_if(days_ago.between(-horizon, -1)) == 0).alias("lapsed"),
        features.alias("features"),
    )
