"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from wattlake.operators.transactions import named_sales, filter_priced
from wattlake.session import run_concurrently
from wattlake.sources.scratch import materialize_with_count

FEATURE_COLUMNS = ("log_sales", "log_quantity", "log_price")
# A standard deviation below this is floating-point noise in a constant column.
MIN_SPREAD = 1e-12


def segment(
    transactions: DataFrame, num_segments: int = 3, num_runs: int = 3
) -> DataFrame:
    """Return each customer's features and k-means `segment`, numbered by ascending quantity.

    Features are standardized before clustering. K-means can converge to a poor local optimum,
    so the lowest-cost model from `num_runs` seeded runs is used.
    """
    customer_features, customer_count = materialize_with_count(
        filter_priced(named_sales(transactions))
        .groupBy("nombre_entidad")
        .agg(
            log(count("*")).alias("log_sales"),
            avg(log("cantidad_comprada")).alias("log_quantity"),
            avg(log("precio")).alias("log_price"),
        )
    )
    if customer_count < 2:
        return customer_features.withColumn("segment", lit(0))
    feature_stats = customer_features.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev > MIN_SPREAD else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    training_data = customer_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
            training_data
        )

    models = run_concurrently(training_data.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(training_data)
    mean_log_quantities = dict(
        clustered.groupBy("prediction").avg("log_quantity").collect()
    )
    sorted_clusters = sorted(mean_log_quantities, key=mean_log_quantities.get)
    segment_id = array_position(lit(sorted_clusters), col("prediction")).cast("int") - 1
    return clustered.select(*customer_features.columns, segment_id.alias("segment"))
