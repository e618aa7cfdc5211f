"""Queries that run each corpus operator with production parameters on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
    when,
)

from wattlake.llm import (
    bpe,
    language_id,
    mixing,
    quality_rules,
    toxicity,
    vector_search,
    warc,
)
from wattlake.llm.batches import sanitize_text
from wattlake.llm.corpus import is_held_out, read_table
from wattlake.llm.near_dedup import cluster_near_duplicates
from wattlake.llm.substring_dedup import remove_repeated_spans
from wattlake.sources.scratch import materialize, create_scratch_folder

TOXICITY_THRESHOLD = 0.3
VECTOR_SCALE = 256
QUERY_ONE_IN = 50
NEIGHBOURS = 5
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    vector = vector_search.quantize("embedding", VECTOR_SCALE)
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ONE_IN == 0)
    return vector_search.top_inner_products(queries, vectors, NEIGHBOURS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding held-out documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def words_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining-text checksum."""
    deduplicated = remove_repeated_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    error_message = concat_ws(
        " ", lit("Damage in a new archive:"), "gap_reason", "path", "start"
    )
    fields = col("fields")
    is_response = col("record_type") == "response"
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(col("sha1"))
        .alias("payload_digest"),
        coalesce("record_type", raise_error(error_message)).alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "class_id", "is_duplicate")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document adds to a mix with cyclic source weights 5, 2 and 1."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, calibrating rules per language."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(quality_rules.measure_quality(docs).drop("text"))
    thresholds = quality_rules.calibrate_thresholds(
        metrics, read_table(spark, sf_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_quality_rules(metrics, thresholds)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of the token ids and decoded bytes."""
    tokenizer = load_multilingual_tokenizer()
    encoded = bpe.encode_texts(read_table(spark, sf_dir, "documents"), tokenizer)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    checksummed = bpe.with_checksums(encoded, tokenizer)
    return checksummed.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def load_multilingual_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from `folder`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
