"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from wattlake.functions.hashing import row_hash
from wattlake.operators.frames import union_all

SALT_COLUMN = "_salt"

# A key is hot if it exceeds this multiple of the average work per task and has this many rows.
HOT_SHARES, HOT_KEY_ROWS = 1.5, 25_000
# Key counts come from a sample with about this many rows for a key at the hot threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100
# Salts are hash-partitioned, so each must be well below the average task load to balance out.
SALTS_PER_SHARE = 8
# A task sorts this many narrow rows in about 100 MB.
ROWS_PER_TASK = 500_000


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that a wide transformation should be able to use."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_sort_partitions(row_count: int) -> int:
    """Return the number of partitions needed to keep per-task sort memory bounded."""
    return ceil(row_count / ROWS_PER_TASK)


def add_round_robin_salt(rows: DataFrame, num_salts: Column | int) -> DataFrame:
    """Assign rows round-robin to `num_salts` values of `SALT_COLUMN`.

    Round-robin assignment distributes even identical rows. Each partition is sorted first, so
    the assignment is deterministic across task retries.
    """
    if isinstance(num_salts, int) and num_salts == 1:
        return rows.withColumn(SALT_COLUMN, lit(0))
    salt = (monotonically_increasing_id() + spark_partition_id()) % num_salts
    return rows.sortWithinPartitions(row_hash(rows.columns)).withColumn(
        SALT_COLUMN, salt.cast("int")
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    split_right: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides so that each matching pair of rows shares exactly one salt.

    A hot key gets salts in proportion to its size. Its rows are split across the salts on one side
    and replicated to every salt on the other. No other rows are sorted or replicated. With
    `split_right`, a key is split on whichever side has more rows for it; otherwise left rows are
    never replicated, as outer joins require. The work is balanced across `tasks`, which defaults
    to `get_shuffle_parallelism`.
    """
    sides = [left, right] if split_right else [left]
    tasks = tasks or get_shuffle_parallelism(left.sparkSession)
    hot_left, hot_right = _hot_key_salts(sides, keys, hot_rows, tasks)
    key_hash = xxhash64(*keys)

    def get_num_salts(salt_counts: Mapping[int, int]) -> Column:
        hashes = lit(list(salt_counts)).cast("array<bigint>")
        return map_from_arrays(hashes, lit(list(salt_counts.values())))[key_hash]

    def add_salt(
        rows: DataFrame, split_keys: Mapping, replicated_keys: Mapping
    ) -> DataFrame:
        salt = lit(0)
        if replicated_keys:
            max_salt = when(
                key_hash.isin(list(replicated_keys)), get_num_salts(replicated_keys) - 1
            ).otherwise(0)
            salt = explode(sequence(salt, max_salt))
        if not split_keys:
            return rows.withColumn(SALT_COLUMN, salt)
        is_hot = key_hash.isin(list(split_keys))
        non_skewed = rows.filter(~is_hot).withColumn(SALT_COLUMN, salt)
        return non_skewed.unionByName(
            add_round_robin_salt(rows.filter(is_hot), get_num_salts(split_keys))
        )

    return add_salt(left, hot_left, hot_right), add_salt(right, hot_right, hot_left)


def _hot_key_salts(
    sides: Sequence[DataFrame], keys: Sequence[str], hot_rows: int, tasks: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return salt counts by key hash for the keys to split on the left and on the right.

    A key with fewer rows is also hot if its join fan-out is large. There are at most `tasks` hot
    keys. Sampling affects only the partitioning, never the join result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    sampled = union_all(
        df.select(*keys)
        .sample(fraction=fraction, seed=side)
        .select(xxhash64(*keys).alias("key_hash"), lit(side).alias("side"))
        for side, df in enumerate(sides)
    )

    def lower_bound(count: Column) -> Column:
        """Subtract two standard errors so that sampling noise does not inflate a key's fan-out."""
        return greatest(count - 2 * sqrt(count * (1 - fraction)), lit(0.0))

    left_count, right_count = (count_if(col("side") == side) for side in (0, 1))
    work = left_count + right_count + lower_bound(left_count) * lower_bound(right_count)
    observation = Observation()
    top_keys = (
        sampled.groupBy("key_hash")
        .agg(work.alias("work"), (right_count > left_count).alias("on_second"))
        .observe(observation, F.sum("work").alias("work"))
        .filter(col("work") >= hot_rows * fraction)
        .orderBy(desc("work"))
        .limit(tasks)
    )
    salt_counts = {}, {}
    for row in top_keys.collect():
        if (skew_factor := row.work * tasks / observation.get["work"]) > HOT_SHARES:
            salt_counts[row.on_second][row.key_hash] = ceil(
                SALTS_PER_SHARE * skew_factor
            )
    return salt_counts
