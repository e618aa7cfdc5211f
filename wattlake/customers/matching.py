"""Normalized and fuzzy name matching for sales with no exact customer match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from wattlake.functions.text import fold_name
from wattlake.operators.edit_distance import near_pairs
from wattlake.operators.frames import greatest_per_key, union_with_label
from wattlake.operators.joins import skew_join
from wattlake.operators.transactions import named_sales
from wattlake.sources.scratch import materialize


def match_normalized_names(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join unmatched sale names to customer names, ignoring case, accents and punctuation.

    `matched_nombre` is null unless there is exactly one candidate name.
    """
    unmatched, known_names = _get_unmatched_and_known_names(transactions, customers)
    candidates = (
        known_names.groupBy(fold_name("nombre").alias("folded_name"))
        .agg(count("*").alias("candidates"), F.min("nombre").alias("nombre"))
        .filter(col("folded_name") != "")
    )
    normalized = unmatched.withColumn("folded_name", fold_name("nombre_entidad"))
    return skew_join(normalized, candidates, ["folded_name"], "left").select(
        *normalized.columns,
        coalesce("candidates", lit(0)).alias("candidate_count"),
        when(col("candidates") == 1, col("nombre")).alias("matched_nombre"),
    )


def fuzzy_match_names(
    transactions: DataFrame, customers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest customer name by edit distance for each unmatched sale name.

    Matching is case-insensitive and exhaustive within `max_distance`. Ties go to the name that
    sorts first, and `tie_count` is the number of equally close names.
    """
    unmatched, known_names = _get_unmatched_and_known_names(transactions, customers)
    unmatched = unmatched.withColumn("probe", lower("nombre_entidad"))
    candidates = known_names.groupBy(lower("nombre").alias("text")).agg(
        F.min("nombre").alias("nombre"), count("*").alias("spellings")
    )
    probes = unmatched.select(col("probe").alias("text")).distinct()
    matches_by_distance = (
        near_pairs(probes, candidates, max_distance, nearest_only=True)
        .join(candidates.withColumnRenamed("text", "target"), "target")
        .groupBy("probe", "distance")
        .agg(
            F.min("nombre").alias("suggested_nombre"), F.sum("spellings").alias("ties")
        )
    )
    best_matches = greatest_per_key(
        matches_by_distance.withColumn("closeness", -col("distance")),
        ["probe"],
        ["closeness"],
    )
    return unmatched.join(best_matches, "probe", "left").select(
        "nombre_entidad",
        "sale_rows",
        "suggested_nombre",
        "distance",
        coalesce("ties", lit(0)).alias("tie_count"),
    )


def _get_unmatched_and_known_names(
    transactions: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched sale names with their `sale_rows` counts, and distinct customer names."""
    names_by_source = {
        "sale": named_sales(transactions).select(col("nombre_entidad").alias("nombre")),
        "record": customers.select("nombre").dropna(),
    }
    is_sale_row = col("mention") == "sale"
    name_stats = materialize(
        union_with_label(names_by_source, "mention")
        .groupBy("nombre")
        .agg(
            count_if(is_sale_row).alias("sale_rows"),
            bool_or(~is_sale_row).alias("is_known"),
        )
    )
    unmatched = name_stats.filter(~col("is_known")).withColumnRenamed(
        "nombre", "nombre_entidad"
    )
    return unmatched.drop("is_known"), name_stats.filter("is_known").select("nombre")
