"""Exact Levenshtein distance join that avoids a cross join.

Each target is split into k + 3 segments. Up to k edits affect at most k segments, so a probe within
distance k contains the other three unchanged, at nearly the same offsets. Both sides get a blocking
key for every way of omitting k segments, and only texts that share a key are compared. This extends
the partition filter of Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012.

Texts with a long common substring, such as a company's legal suffix, can produce a hot key. Instead
of being compared, they are re-blocked on the omitted segments, which are also within distance k.
Once that remainder is so short that all pairs match, the hot key is salted instead.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from wattlake.operators.frames import union_with_label, union_all
from wattlake.operators.joins import Lookup
from wattlake.operators.skew import SALT_COLUMN, get_shuffle_parallelism
from wattlake.sources.scratch import materialize, materialize_with_count

KEPT_SEGMENTS = 3
# A blocking key is hot when it would need more than this many comparisons per text.
COMPARISONS_PER_TEXT = 32
PAIRS_PER_SALT = 1_000_000


def near_pairs(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    *,
    within: Sequence[str] = (),
    nearest_only: bool = False,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return all (`probe`, `target`) pairs within `max_distance` edits, with their `distance`.

    Both inputs must contain distinct `text` values. If `within` is given, only texts with equal
    values in those columns are paired, and the columns are included in the result.

    With `nearest_only`, pairs beyond a probe's minimum distance may be omitted. Probes that hit a
    hot key are first matched at a smaller distance, which is much cheaper, and only the unmatched
    ones are re-blocked.
    """
    spark = probes.sparkSession
    sides = {
        "probe": probes.select(*within, "text"),
        "target": targets.select(*within, "text"),
    }
    pending = union_with_label(sides, "side").withColumns(
        {"key": xxhash64(lit(0), *within), "rest": col("text")}
    )
    candidates = []
    try_smaller_distance = nearest_only and max_distance > 1
    while pending is not None:
        # Repartition across all tasks first, since each text explodes into many keys.
        texts = materialize(
            pending.repartition(get_shuffle_parallelism(spark), "key", "text")
        )
        keyed, pending = [_keyed(texts, side, max_distance) for side in sides], None
        hot_keys = _find_hot_keys(*keyed, max_distance, comparisons_per_text)
        if not hot_keys.is_empty:
            flagged = [hot_keys.add_to(df, "left") for df in keyed]
            keyed = [_add_salt(df.filter(col("targets").isNull())) for df in flagged]
            pending = (
                union_all(flagged)
                .dropna(subset="targets")
                .select(texts.columns)
                .distinct()
            )
        if try_smaller_distance and pending is not None:
            is_probe = col("side") == "probe"
            try_smaller_distance = False
            hot_probes = (
                flagged[0].dropna(subset="targets").select(*within, "text").distinct()
            )
            options = {"within": within, "comparisons_per_text": comparisons_per_text}
            closer_pairs = materialize(
                near_pairs(
                    hot_probes, targets, max_distance - 1, nearest_only=True, **options
                )
            )
            candidates.append(closer_pairs.drop("distance"))
            matched_probes = closer_pairs.select(*within, col("probe").alias("text"))
            unmatched_probes, unmatched_count = materialize_with_count(
                pending.filter(is_probe).join(
                    matched_probes, [*within, "text"], "left_anti"
                )
            )
            candidate_targets = pending.filter(~is_probe).join(
                unmatched_probes, "key", "left_semi"
            )
            pending = (
                unmatched_probes.unionByName(candidate_targets)
                if unmatched_count
                else None
            )
        left, right = (
            df.select("key", *within, col("text").alias(side))
            for side, df in zip(sides, keyed)
        )
        # Prevent a broadcast join: the optimizer's size estimates ignore the key explosion.
        candidates.append(left.hint("merge").join(right, ["key", *within]).drop("key"))
    edit_distance = levenshtein("probe", "target", max_distance)
    distance = when(col("probe") == col("target"), 0).otherwise(edit_distance)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _find_hot_keys(
    probes: DataFrame, targets: DataFrame, max_distance: int, comparisons_per_text: int
) -> Lookup:
    """Find keys with too many candidate pairs, setting the `targets` count on those to re-block.

    If the remainder is so short that all pairs match anyway, only the `salts` count is set.
    Probes generate far more keys than targets, so they are counted only for keys with many targets.
    """
    probe_count = col("count").cast("double")
    target_count = col("targets")
    frequent_keys = Lookup(
        targets.groupBy("key")
        .agg(count("*").alias("targets"), F.max(length("rest")).alias("longest_rest"))
        .filter(target_count > comparisons_per_text),
        ["key"],
    )
    if frequent_keys.is_empty:
        return frequent_keys
    counts = (
        frequent_keys.add_to(probes).groupBy("key", "targets", "longest_rest").count()
    )
    pair_count = probe_count * target_count
    can_reblock = col("longest_rest") > max_distance
    is_hot = pair_count > (probe_count + target_count) * comparisons_per_text
    hot_keys = counts.filter(
        is_hot & (can_reblock | (pair_count > PAIRS_PER_SALT))
    ).select(
        "key",
        when(can_reblock, target_count).alias("targets"),
        when(~can_reblock, ceil(pair_count / PAIRS_PER_SALT)).alias("salts"),
    )
    return Lookup(hot_keys, ["key"])


def _add_salt(df: DataFrame) -> DataFrame:
    """Salt keys that have `salts` set: hash each probe to one salt and replicate targets to all."""
    num_salts = coalesce("salts", lit(1))
    probe_salt = array(pmod(xxhash64("text"), num_salts))
    all_salts = sequence(lit(0), num_salts - 1)
    salt = explode(when(col("side") == "probe", probe_salt).otherwise(all_salts))
    return df.withColumn(SALT_COLUMN, salt).withColumn(
        "key", xxhash64("key", SALT_COLUMN)
    )


def _keyed(texts: DataFrame, side: str, max_distance: int) -> DataFrame:
    """Explode a side's texts by split, with kept segments hashed into `key` and gaps in `rest`."""
    num_segments = max_distance + KEPT_SEGMENTS
    splits_sql = ", ".join(
        f"named_struct('bounds', array{bounds}, 'shifts', array{shifts})"
        for bounds, shifts in _enumerate_segment_splits(
            max_distance, max_distance if side == "probe" else 0
        )
    )
    exploded = texts.filter(col("side") == side).select(
        "*", inline(expr(f"array({splits_sql})"))
    )
    bounds, shifts = col("bounds"), col("shifts")
    target_length = length("rest") - element_at(shifts, -1)
    offsets = [
        (bounds[i] * target_length / num_segments).cast("int") + shifts[i]
        for i in range(2 * max_distance + 2)
    ]
    substrings = [
        substr("rest", start + 1, end - start) for start, end in pairwise(offsets)
    ]
    key = xxhash64("key", bounds, target_length, *substrings[::2])
    remainder = concat_ws("", *substrings[1::2])
    return exploded.withColumns({"key": key, "rest": remainder}).select(texts.columns)


def _enumerate_segment_splits(
    num_omitted: int, max_shift: int
) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Yield each way to omit `num_omitted` segments and resize them by up to `max_shift` in total.

    A split lists the boundaries between alternating kept and omitted substrings, from start to
    end. Each boundary is given as a segment index and a shift from its offset in the target.
    """
    num_segments = num_omitted + KEPT_SEGMENTS
    for omitted in combinations(range(num_segments), num_omitted):
        # Adjacent omitted segments merge into one gap, so their shared boundary cancels out.
        bounds = sorted(set(omitted) ^ {segment + 1 for segment in omitted})
        padding = 2 * num_omitted - len(bounds) + 1
        for length_deltas in product(
            range(-max_shift, max_shift + 1), repeat=len(bounds) // 2
        ):
            if sum(map(abs, length_deltas)) <= max_shift:
                steps = [step for delta in length_deltas for step in (0, delta)]
                yield (0, *bounds, *[num_segments] * padding), (
                    0,
                    *accumulate(steps + [0] * padding),
                )
