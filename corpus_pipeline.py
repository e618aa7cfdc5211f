"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return the
`documents` schema, and extra input columns are ignored. Each stage's output is materialized as
Parquet before the next stage reads it. Every stage accepts empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wattlake.llm import bpe, mixing, near_dedup, quality_rules, substring_dedup
from wattlake.llm.corpus import read_table
from wattlake.llm.queries import SOURCE_WEIGHTS, load_multilingual_tokenizer
from wattlake.session import build_session
from wattlake.sources.scratch import materialize_steps, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and short texts."""
    metrics_df = quality_rules.measure_quality(docs.select(COLUMNS))
    thresholds = quality_rules.calibrate_thresholds(
        metrics_df, read_table(spark, sf_dir, "labels")
    )
    return (
        quality_rules.apply_quality_rules(metrics_df, thresholds)
        .filter("kept")
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return near_dedup.drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage. Drop documents that lose all their words."""
    deduped_df = substring_dedup.remove_repeated_spans(docs.select(COLUMNS))
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_changed | (col("n_removed") < col("n_words")))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their id.

    A null source is treated as a separate source, and texts with no words are excluded.
    """
    plan_df = mixing.plan_mix(
        docs.select(COLUMNS), mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(plan_df).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`. A null text produces an empty array."""
    encoded_df = bpe.encode_texts(docs.select(COLUMNS), load_multilingual_tokenizer())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
