"""Suggest fixes for values that staging fails to parse or normalize, without modifying the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from wattlake.entities import MEASURES
from wattlake.functions.numbers import line_total, parse_float_leniently
from wattlake.functions.text import fold_name
from wattlake.operators.frames import with_pushdown_barrier
from wattlake.operators.joins import Lookup
from wattlake.operators.standardize import standardize
from wattlake.sources.scratch import materialize


def recover_numbers(raw_df: DataFrame) -> DataFrame:
    """Leniently reparse transactions whose quantity or price becomes null during staging.

    `recovered_amount` is the amount missing from reports, or null if either value is still null.
    """
    raw_cols = {name: f"raw_{name}" for name in MEASURES}
    staged_df = standardize(
        raw_df.withColumns({raw_col: col(name) for name, raw_col in raw_cols.items()})
    )
    quantity_parse_failed, price_parse_failed = (
        col(name).isNull() & col(raw_col).isNotNull()
        for name, raw_col in raw_cols.items()
    )
    reparsed_cols = {
        name: coalesce(name, parse_float_leniently(col(raw_col)))
        for name, raw_col in raw_cols.items()
    }
    return (
        with_pushdown_barrier(staged_df, *MEASURES)
        .filter(quantity_parse_failed | price_parse_failed)
        .withColumns(reparsed_cols)
        .select(
            "load_date",
            "tipo_transaccion",
            "nombre_entidad",
            *raw_cols.values(),
            *MEASURES,
        )
        .withColumn("recovered_amount", line_total())
    )


def source_aliases(transactions: DataFrame, main_share: float = 0.01) -> DataFrame:
    """Map each energy code to a canonical `source`, recording the match method in `basis`.

    Codes that differ only in accents or whitespace are grouped under their most frequent
    spelling, which is canonical if the group has at least `main_share` of the rows. Synonyms
    such as 'fotovoltaica' cannot be matched by spelling, so they are resolved by majority vote
    over their counterparties' most traded sources. `vote_share` is the top source's vote share.
    """
    usage_df = materialize(
        transactions.groupBy("nombre_entidad", "tipo_energia")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", fold_name("tipo_energia"))
    ).filter(col("folded") != "")
    row_count = F.sum("row_count").alias("row_count")
    code_counts_df = usage_df.groupBy("folded", "tipo_energia").agg(row_count)
    source_lookup = Lookup(
        code_counts_df.groupBy("folded")
        .agg(_weighted_mode("tipo_energia", "row_count").alias("source"), row_count)
        .filter(col("row_count") / usage_df.agg(row_count).scalar() >= main_share)
        .drop("row_count"),
        ["folded"],
    )
    votes_df = _infer_source_by_vote(source_lookup.add_to(usage_df, "left"))
    has_majority = col("vote_share") > 0.5
    match_method = (
        when(col("source") == col("tipo_energia"), "main")
        .when(col("source").isNotNull(), "spelling")
        .when(has_majority, "counterparties")
        .otherwise("unknown")
    )
    resolved_source = coalesce("source", when(has_majority, col("winner")))
    return (
        source_lookup.add_to(code_counts_df, "left")
        .join(votes_df, "folded", "left")
        .withColumns({"source": resolved_source, "basis": match_method})
        .select("tipo_energia", "row_count", "source", "basis", "vote_share")
    )


def _infer_source_by_vote(usage_df: DataFrame) -> DataFrame:
    """For each unmatched normalized code, find its counterparties' most common top source."""
    top_source_df = (
        usage_df.filter(col("source").isNotNull())
        .groupBy("nombre_entidad", "source")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("nombre_entidad")
        .agg(_weighted_mode("source", "row_count").alias("source"))
    )
    unmatched_df = (
        usage_df.filter(col("source").isNull())
        .select("folded", "nombre_entidad")
        .distinct()
    )
    return (
        unmatched_df.join(top_source_df, "nombre_entidad")
        .groupBy("folded", "source")
        .count()
        .groupBy("folded")
        .agg(
            _weighted_mode("source", "count").alias("winner"),
            (F.max("count") / F.sum("count")).alias("vote_share"),
        )
    )


def _weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the value with the highest weight, breaking ties by the greatest value."""
    return F.max(struct(weight_col, value_col))[value_col]
