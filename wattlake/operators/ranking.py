"""Global ranking without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
)

from wattlake.operators.frames import literal_frame
from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.sources.scratch import materialize


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add each row's `position` by `order_by`, and `value_col`'s `running_total` and `grand_total`.

    Rows are range-partitioned and ranked in parallel. Each partition is then offset by the
    totals of the preceding partitions.
    """
    spark = df.sparkSession
    rank_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = materialize(
        df.repartitionByRange(get_shuffle_parallelism(spark), *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                "_rank": row_number().over(rank_window),
                "_sum": F.sum(value_col).over(running_window),
            }
        )
    )
    partition_stats = (
        ranked.groupBy("_slice").agg(F.max("_rank"), max_by("_sum", "_rank")).collect()
    )
    offsets, row_offset, total = [], 0, 0.0
    for partition_id, row_count, partition_total in sorted(partition_stats):
        offsets.append((partition_id, row_offset, total))
        row_offset = row_offset + row_count
        total = total + partition_total
    offsets_df = literal_frame(
        spark, offsets, "_slice int, _rows_before bigint, _sum_before double"
    )
    # One row per partition, so the broadcast size is bounded by the shuffle parallelism.
    return ranked.join(broadcast(offsets_df), "_slice").select(
        *df.columns,
        (col("_rows_before") + col("_rank")).alias("position"),
        (col("_sum_before") + col("_sum")).alias("running_total"),
        lit(total).alias("grand_total"),
    )
