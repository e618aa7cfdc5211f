"""Skew-resistant joins that decide whether to broadcast based on measured size."""

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    last,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wattlake.operators.frames import union_all
from wattlake.operators.skew import HOT_KEY_ROWS, SALT_COLUMN, salt_hot_keys
from wattlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_CELL = 16
# Bloom filter size in 64-bit words, and the number of bits each key sets within a single word.
FILTER_WORDS, FILTER_BITS = 2**20, 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to distribute them across all tasks.

    If `tasks` is set, both sides get that many partitions, regardless of the session config.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    left, right = salt_hot_keys(
        left, right, keys, split_right=how == "inner", hot_rows=hot_rows, tasks=tasks
    )
    if tasks:
        left, right = (
            side.repartition(tasks, *keys, SALT_COLUMN) for side in (left, right)
        )
    join = join_null_safe if null_safe else DataFrame.join
    return join(left, right, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


class Lookup:
    """A lookup table, materialized and measured once, for enriching larger tables.

    It is broadcast if it fits in `max_bytes`, which avoids shuffling the large side.
    Otherwise it falls back to a salted shuffle join.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        row_text = concat_ws("", *[col(name).cast("string") for name in rows.columns])
        row_bytes = octet_length(row_text) + BYTES_PER_CELL * len(rows.columns)
        observation = Observation()
        self.rows = materialize(
            rows.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        self.keys = list(keys)
        self.is_empty = observation.get["bytes"] is None
        self.is_small = self.is_empty or observation.get["bytes"] <= max_bytes

    def add_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup table using null-safe equality on the keys."""
        if self.is_small:
            return join_null_safe(facts, broadcast(self.rows), self.keys, how)
        return skew_join(facts, self.rows, self.keys, how, null_safe=True)

    def add_to_few(self, facts: DataFrame) -> DataFrame:
        """Left join `facts` to the lookup when few rows match. Key types must be identical.

        If the lookup is too large to broadcast, a fixed-size Bloom filter is broadcast instead.
        Only the rows that pass it are shuffled and joined; the rest skip the shuffle.
        """
        if self.is_small:
            return self.add_to(facts, "left")
        word_index, bitmask = self._filter_place()
        probed = facts.join(broadcast(self._filter), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        candidates = materialize(probed.filter(may_match).drop("_word", "_bits"))
        unmatched = probed.filter(~may_match).drop("_word", "_bits")
        return union_all([self.add_to(candidates, "left"), unmatched])

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, bitmask = self._filter_place()
        by_word = self.rows.groupBy(word_index.alias("_word"))
        return materialize(by_word.agg(bit_or(bitmask).alias("_bits")))

    def _filter_place(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and its bitmask within that word."""
        word_hash, *bit_hashes = (
            xxhash64(*self.keys, lit(seed)) for seed in range(FILTER_BITS + 1)
        )
        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, pmod(h, 64).cast("int")) for h in bit_hashes
        )
        return pmod(word_hash, FILTER_WORDS), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    version_time_col: str,
    *,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    `versions` must be unique by key and time. Events with no such version, or with a null key,
    get nulls. Both sides are unioned and sorted by time per key, and the latest version is
    forward-filled, so the cost is linear regardless of the number of versions per key.
    """
    version_struct = struct(*[name for name in versions.columns if name != key])
    versions = versions.filter(col(key).isNotNull()).select(
        key,
        col(version_time_col).alias(event_time_col),
        version_struct.alias("_version"),
    )
    timeline = union_all(salt_hot_keys(events, versions, [key], hot_rows=hot_rows))
    is_event = col("_version").isNull()
    running_window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy(event_time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_known", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, "_known.*")
    )
