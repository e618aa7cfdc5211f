"""Mix sources to target weights, using full epochs plus a weighted sample for the remainder.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir", IPL 2006. Each
document's sampling key is an exponential variate divided by its quality. Selecting documents in
key order is equivalent to quality-weighted sampling without replacement.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    sqrt,
    when,
)

from wattlake.functions.hashing import row_hash, hash_to_uniform
from wattlake.llm.batches import ColumnArrays, sanitize_text, with_computed_columns
from wattlake.llm.rows import ROW_STRUCT_COLUMN, pack_columns, unpack_columns
from wattlake.llm.words import (
    LETTER_BYTES,
    NON_WHITESPACE_BYTES,
    TokenizedTexts,
    count_bytes,
)
from wattlake.operators.joins import Lookup, join_null_safe
from wattlake.operators.ranking import rank_with_running_total
from wattlake.sources.scratch import materialize

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9
# Added to the exponential variate to keep the log of the sampling key finite.
MIN_WAIT = 1e-20


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources_df = docs_df.select("source").distinct().withColumn("one", lit(1))
    ranked_df = rank_with_running_total(sources_df, [asc_nulls_last("source")], "one")
    cycle_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked_df.select(
        "source", lit([float(w) for w in weight_cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Allocates `share` of the total word count across sources according to `weights_df`. Each source
    is capped at `max_epochs` times its size, and the excess is redistributed. Documents are never
    split, so a source can miss its target by up to half a document. Also adds or overwrites `size`
    (document word count), `source_size`, `target` and `taken` (words included in the mix).

    `quality` defaults to the text's letter ratio; null, NaN or non-positive values are sampled
    last. All input rows are returned, and null counts as its own source. Sources without a positive
    weight get no copies, nor do null or wordless texts. Duplicate rows all count towards sizes and
    are sampled together. The result is deterministic for a given seed, regardless of partitioning.
    """
    keyed_df = _keyed(docs_df, quality, seed)
    sizes_df = materialize(
        keyed_df.filter(col("size") > 0).select("source", "key", "size")
    )
    targets_df = materialize(
        _compute_source_targets(sizes_df, weights_df, share, max_epochs)
    )
    plans_df = join_null_safe(
        targets_df, _find_sampling_cutoffs(sizes_df, targets_df), ["source"], "left"
    )

    key = col("key")
    cutoff_key = col("last_key")
    size = col("size")
    is_sampled = (key < cutoff_key) | ((key == cutoff_key) & col("takes_last"))
    copies = when(size > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)
    return unpack_columns(
        Lookup(plans_df, ["source"]).add_to(keyed_df, "left"),
        size=size,
        source_size=coalesce("source_size", lit(0)),
        target=coalesce("target", lit(0.0)),
        taken=size * copies,
        copies=copies,
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Build the mix by repeating each planned row `copies` times, numbering the copies in `epoch`."""
    selected_df = plan_df.filter(col("copies") > 0)
    return selected_df.withColumn("epoch", explode(sequence(lit(1), "copies")))


def _keyed(docs_df: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    """Pack each row into a struct and add its `source`, `size` and log-scale sampling `key`."""
    exp_variate = -log(hash_to_uniform(row_hash(["doc_id", "text"], seed))) + MIN_WAIT
    quality_cols = {} if quality is None else {"quality": quality.cast("double")}
    packed_df = pack_columns(
        docs_df, source=col("source"), wait=exp_variate, **quality_cols
    )
    metrics_df = with_computed_columns(
        packed_df,
        sanitize_text(f"{ROW_STRUCT_COLUMN}.text"),
        _compute_text_metrics,
        "size long, letters double",
    )
    weight = nanvl("quality" if quality_cols else "letters", lit(0.0))
    weight = least(greatest(weight, lit(MIN_QUALITY)), lit(MAX_QUALITY))
    return metrics_df.select(
        ROW_STRUCT_COLUMN, "source", "size", log(col("wait") / weight).alias("key")
    )


def _compute_text_metrics(texts: pa.Array) -> ColumnArrays:
    tokenized = TokenizedTexts(texts)
    non_whitespace_counts = np.maximum(
        count_bytes(tokenized.texts, NON_WHITESPACE_BYTES), 1
    )
    return (
        tokenized.counts,
        count_bytes(tokenized.texts, LETTER_BYTES) / non_whitespace_counts,
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a remaining sampling `budget`."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        join_null_safe(totals_df, source_weights_df, ["source"], "left")
    )
    size = col("source_size")
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))

    # Water-filling allocation: each iteration either caps at least one more source or terminates.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= size * max_epochs
        remaining_words, uncapped_weight, num_capped = sources_df.agg(
            F.sum(size) * share
            - F.sum(when(is_capped, size * max_epochs).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped

    target = least(weight * words_per_weight, (size * max_epochs).cast("double"))
    return sources_df.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round((target - target % size) / size).cast("int").alias("epochs"),
        (target % size).alias("budget"),
        sqrt("documents").alias("resolution"),
    )


def _find_sampling_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each source's budget cutoff (`last_key`) and whether it is inclusive (`takes_last`).

    Uses a two-level prefix sum: first over key bins, then over the keys in the cutoff bin. The log
    key has a density below 1/2 for any quality distribution, so for n documents each level sorts
    about sqrt(n) rows and no task processes an entire source.
    """
    key_bin = floor(col("key") * col("resolution"))
    budget_lookup = Lookup(
        targets_df.select("source", "resolution", "budget"), ["source"]
    )
    cutoff_bins_df = _find_budget_boundary(
        budget_lookup.add_to(sizes_df).withColumn("bin", key_bin), "bin"
    ).drop("size")
    cutoff_candidates_df = (
        Lookup(cutoff_bins_df, ["source"])
        .add_to(sizes_df)
        .filter(key_bin == col("bin"))
    )
    return _find_budget_boundary(cutoff_candidates_df, "key").select(
        "source",
        col("key").alias("last_key"),
        (2 * col("budget") >= col("size")).alias("takes_last"),
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value that exhausts each source's `budget`, and the budget left for it."""
    totals_df = df.groupBy("source", "resolution", "budget", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    remaining_budget_df = totals_df.withColumn("budget", col("budget") - preceding_size)
    return remaining_budget_df.filter(
        (col("budget") >= 0) & (col("budget") < col("size"))
    )
