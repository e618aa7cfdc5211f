"""Trading volume metrics by energy source and counterparty."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattlake.functions.numbers import sum_where
from wattlake.operators.frames import literal_frame
from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.operators.transactions import is_purchase, is_sale, filter_finite


def energy_balance(transactions: DataFrame) -> DataFrame:
    """Aggregate energy bought and sold per source and day, with the running net position."""
    running_window = Window.partitionBy("tipo_energia").orderBy("load_date")
    return (
        filter_finite(
            transactions.filter(is_purchase() | is_sale()), "cantidad_comprada"
        )
        .groupBy("load_date", "tipo_energia")
        .agg(
            sum_where(is_purchase(), "cantidad_comprada").alias("bought"),
            sum_where(is_sale(), "cantidad_comprada").alias("sold"),
        )
        .withColumn("net", col("bought") - col("sold"))
        .withColumn("running_net", F.sum("net").over(running_window))
    )


def find_heavy_hitters(
    transactions: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find counterparties that account for at least `share` of transactions with a non-null name.

    A frequent-items sketch with 1/`error` counters generates candidates with no false negatives.
    A second scan computes exact counts for those candidates. Neither shuffles the full name column.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share.")
    spark = transactions.sparkSession
    name = col("nombre_entidad")
    names = transactions.select(name).dropna()
    # A single task merges the sketches, so coalesce to avoid building one per input split.
    (candidates,) = (
        names.coalesce(get_shuffle_parallelism(spark))
        .freqItems(names.columns, error)
        .first()
    )
    counts = dict(names.groupBy(when(name.isin(candidates), name)).count().collect())
    total = sum(counts.values())
    counts.pop(None, None)
    return literal_frame(
        spark,
        [
            (candidate, count, total)
            for candidate, count in counts.items()
            if count / total >= share
        ],
        "nombre_entidad string, estimated_rows bigint, total_rows bigint",
    )
