"""Exact-size stratified sampling of rows without a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wattlake.functions.hashing import row_hash, hash_to_uniform
from wattlake.operators.joins import Lookup

# At most one row in this many is shuffled, on average.
BUCKETS_PER_DRAW = 64


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum (or all, if fewer), uniformly without replacement.

    Duplicate rows are sampled separately, and the result depends on the seed but not on row
    order or partitioning. Adds `stratum_rows`, the size of each row's stratum.

    Rows are hashed into buckets, and draws are first allocated using the bucket counts.
    Only rows in buckets with at least one draw are then shuffled.
    """
    bucket_keys = [*strata, "_bucket"]
    bucket = pmod(row_hash(df.columns, seed), lit(sample_size * BUCKETS_PER_DRAW))
    bucketed = df.withColumn("_bucket", bucket)
    buckets = bucketed.groupBy(*bucket_keys).count()
    buckets = buckets.withColumn(
        "stratum_rows", F.sum("count").over(Window.partitionBy(*strata))
    )
    quotas = (
        _rank_draws(buckets, strata, sample_size, seed)
        .groupBy(*bucket_keys, "stratum_rows")
        .agg(count("*").alias("_quota"))
    )
    candidates = Lookup(quotas, bucket_keys).add_to(bucketed)
    distinct_rows = candidates.groupBy(*candidates.columns).count()
    ranked = _rank_draws(distinct_rows, bucket_keys, sample_size, seed)
    return ranked.filter(col("_draw") <= col("_quota")).select(
        *df.columns, "stratum_rows"
    )


def _rank_draws(
    groups: DataFrame, partition_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return the first `sample_size` draws, numbered in `_draw`, from groups of `count` members.

    Each member has an exponentially distributed arrival time, and the earliest are drawn. With
    n members remaining, the next arrives at n times the rate, so a group's first arrivals can
    be generated from its count alone, regardless of its size.
    """
    group_cols = groups.drop("count").columns

    def sample_interarrival(member_index: Column) -> Column:
        uniform = hash_to_uniform(
            xxhash64(row_hash(group_cols, seed), member_index.cast("long"))
        )
        return -log(uniform) / (col("count") - member_index + 1)

    def take_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        draw = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("_arrival")
        )
        ranked = df.withColumn("_arrival", arrival_time).withColumn("_draw", draw)
        return ranked.filter(col("_draw") <= sample_size)

    # Prune groups whose first arrival is too late, since none of their members can be drawn.
    candidate_groups = take_earliest(groups, sample_interarrival(lit(1)))
    member_index = explode(sequence(lit(1), least("count", lit(sample_size))))
    member_window = Window.partitionBy(*group_cols).orderBy("_member")
    arrival_time = F.sum(sample_interarrival(col("_member"))).over(member_window)
    return take_earliest(
        candidate_groups.withColumn("_member", member_index), arrival_time
    )
