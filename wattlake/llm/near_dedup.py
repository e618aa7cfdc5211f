"""Cluster near-duplicate documents using BagMinHash LSH and exact multiset overlap.

Identical texts are collapsed into one node. Nodes that share an LSH band form a bucket, and
buckets with the same minimum node (the pivot) form a canopy. Each canopy is verified in tiles of
bounded size. Each tile returns a spanning forest of its matches, so pairs are never materialized.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattlake.llm.bag_minhash import ShingleBags, hash_bands, compute_signatures
from wattlake.llm.batches import (
    ColumnArrays,
    flat_map_texts,
    sanitize_text,
    with_computed_columns,
)
from wattlake.llm.overlap import min_required_overlap, cluster_by_similarity
from wattlake.llm.rows import (
    ROW_STRUCT_COLUMN,
    pack_columns,
    row_key,
    unpack_columns,
    with_group_summary,
)
from wattlake.operators.components import connected_components
from wattlake.operators.joins import skew_join
from wattlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_steps,
)

# Fixed weight added to each text's shingle count. This also bounds the number of texts per tile.
TEXT_OVERHEAD_WEIGHT = 500
# Canopies with more texts than this are split, regardless of text length.
INITIAL_TILE_SIZE = 128
DOC_KEY_COLUMNS = ["doc", "digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their shingle multisets have a weighted Jaccard similarity of at least
    `threshold`. With the defaults, the false negative rate for a pair exactly at the threshold is
    three in a million. `tile_weight` bounds per-task memory without affecting recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tile_weight: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `is_duplicate` for each input row.

    A cluster is a connected component of matching documents. Its smallest id is the `class_id`,
    and all its other documents are marked as duplicates. A text shorter than the shingle width is
    treated as one shingle. Texts that are null or have no words never match. A null id is replaced
    by a number above 2**62 in `class_id`. Identical rows get the same result. Columns other than
    `doc_id` and `text` are ignored.
    """
    return _cluster_documents(docs, similarity).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single row with the smallest id from each cluster, preserving all columns."""
    canonical_docs = _cluster_documents(docs, similarity).filter(~col("is_duplicate"))
    rows = pack_columns(docs, **_build_doc_key_columns()).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return unpack_columns(
        rows.join(canonical_docs, DOC_KEY_COLUMNS, "left_semi").select(
            ROW_STRUCT_COLUMN
        )
    )


def _build_doc_key_columns() -> dict[str, Column]:
    return {
        "doc": row_key("doc_id", "text"),
        "digest": unhex(sha2(sanitize_text(), 256)),
    }


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = docs.select("doc_id", "text").withColumns(
        {**_build_doc_key_columns(), "text": sanitize_text()}
    )
    return materialize_steps(
        docs.sparkSession, partial(_assign_clusters, rows, similarity)
    )


def _assign_clusters(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    compute_sketches = partial(_compute_lsh_sketches, similarity=similarity)
    with_sketches = with_computed_columns(
        rows, col("text"), compute_sketches, "size long, buckets array<long>"
    )
    sketches = materialize(with_sketches.drop("text"))
    nodes = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size", "buckets")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    labelled_nodes = nodes.drop("buckets").join(
        _compute_cluster_labels(rows, nodes, similarity), "node", "left"
    )
    clusters = with_group_summary(
        labelled_nodes.filter(
            col("label").isNotNull() | (col("copies") > 1)
        ).withColumn("label", coalesce("label", "node")),
        "label",
        spread_by="node",
        first=F.min(struct(*DOC_KEY_COLUMNS)),
        class_size=F.sum("copies"),
    )
    members = skew_join(
        sketches.select("doc_id", *DOC_KEY_COLUMNS),
        clusters.select("digest", "first", "class_size"),
        ["digest"],
        "left",
    )
    canonical_key = coalesce("first", struct(*DOC_KEY_COLUMNS))
    return members.select(
        "doc_id",
        canonical_key["doc"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical_key != struct(*DOC_KEY_COLUMNS)).alias("is_duplicate"),
        *DOC_KEY_COLUMNS,
    )


def _compute_cluster_labels(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a cluster `label` for each `node` that shares an LSH bucket with another node."""
    members = materialize(_build_canopies(nodes, similarity))
    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "node", *DOC_KEY_COLUMNS
    )
    texts = materialize(
        rows.dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidate_keys, DOC_KEY_COLUMNS)
        .select("node", "text")
    )

    initial_labels = texts.select("node", col("node").alias("label"))
    labels = _merge_labels(
        initial_labels,
        _verify_candidates(_assign_initial_tiles(members), texts, similarity),
    )

    split_members = members.filter(col("tiles") > 1)
    if split_members.isEmpty():
        return labels
    unresolved, unresolved_count = materialize_with_count(
        _find_unresolved_members(split_members, labels, texts, similarity)
    )
    if not unresolved_count:
        return labels
    return _merge_labels(
        labels,
        _verify_candidates(
            _build_cross_tiles(unresolved, similarity), texts, similarity
        ),
    )


def _build_canopies(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each `node` with the `pivot` of each shared bucket and add the canopy's tile count."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = with_group_summary(
        node_buckets,
        "bucket",
        spread_by="node",
        having=F.count("*") > 1,
        pivot=F.min("node"),
    )
    members = shared_buckets.select("pivot", "node", "size").distinct()
    num_tiles_by_weight = _count_partitions(lit(True), similarity.tile_weight)
    num_tiles = greatest(num_tiles_by_weight, ceil(F.count("*") / INITIAL_TILE_SIZE))
    return with_group_summary(members, "pivot", spread_by="node", tiles=num_tiles)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles for the first pass, which fully resolves only single-tile canopies.

    A large group of near-duplicates produces a canopy for almost every band. Its two largest
    canopies usually connect it, because their tiles overlap and each contains its pivot, so the
    other split canopies are skipped in this pass.
    """
    is_pivot = col("node") == col("pivot")
    num_tiles = col("tiles")
    largest_first = Window.partitionBy("node").orderBy(num_tiles.desc(), "pivot")
    hashed_tile = array(pmod(xxhash64("node", "pivot"), num_tiles))
    return (
        members.withColumn("place", row_number().over(largest_first))
        .filter((num_tiles == 1) | (col("place") <= 2) | is_pivot)
        .withColumn(
            "tile",
            explode(when(is_pivot, _index_range(num_tiles)).otherwise(hashed_tile)),
        )
        .withColumn("label", col("node"))
    )


def _find_unresolved_members(
    split_members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return members of split canopies that may still match a cluster in another tile.

    Counting the shingles unique to a text within `split_members` gives an upper bound on its
    overlap with any other member. In linear time, this prunes heavily edited copies and texts that
    only share boilerplate. Remaining members are flagged `is_stray` unless they are in the cluster
    of their canopy's representative, the text with the highest fraction of shared shingles.
    Canopies with the same representative cluster are merged.
    """
    shingles = flat_map_texts(
        texts.join(split_members, "node", "left_semi"),
        partial(_explode_shingles, width=similarity.shingle_words),
        "node long, element long",
    )
    shingle_counts = shingles.groupBy("element").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter(col("n") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    size = col("size")
    max_overlap = col("size") - coalesce("own", lit(0))
    candidates = materialize(
        split_members.join(labels, "node")
        .join(unique_counts, "node", "left")
        .filter(
            max_overlap
            >= min_required_overlap(size + max_overlap, similarity.threshold)
        )
    )
    with_canopy_stats = with_group_summary(
        candidates,
        "pivot",
        spread_by="node",
        having=F.min("label") != F.max("label"),
        smallest=F.min("size"),
        typical=F.max(struct(max_overlap / size, "label"))["label"],
    )
    can_match = max_overlap >= min_required_overlap(
        size + col("smallest"), similarity.threshold
    )
    is_outlier = (col("label") != col("typical")).alias("is_stray")
    merged_pivot = col("typical").alias("pivot")
    return (
        with_canopy_stats.filter(can_match)
        .select(merged_pivot, "node", "size", "label", is_outlier)
        .distinct()
    )


def _build_cross_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build two-block tiles that pair each outlier (`is_stray`) with every member of its canopy."""
    is_outlier = col("is_stray")
    block_weight = similarity.tile_weight // 2
    with_block_counts = with_group_summary(
        members,
        "pivot",
        spread_by="node",
        having=bool_or(is_outlier),
        strays=_count_partitions(is_outlier, block_weight),
        others=_count_partitions(~is_outlier, block_weight),
    )
    node_hash = xxhash64("node")
    outlier_blocks = col("strays")
    other_blocks = col("others")
    block = when(is_outlier, pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(node_hash, other_blocks)
    )
    partner_ids = _index_range(
        when(is_outlier, outlier_blocks + other_blocks).otherwise(outlier_blocks)
    )
    block_pairs = with_block_counts.withColumn("partner", explode(partner_ids))
    return block_pairs.withColumn(
        "tile", greatest(block, "partner") * outlier_blocks + least(block, "partner")
    )


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the labels of matching texts within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        bags = ShingleBags.of(tile["text"], similarity.shingle_words)
        labels = tile["label"].to_numpy()
        root_labels = labels[cluster_by_similarity(bags, similarity.threshold)]
        return pa.table(
            {
                "src": labels[labels != root_labels],
                "dst": root_labels[labels != root_labels],
            }
        )

    tile_texts = tile_assignments.select("pivot", "tile", "node", "label").join(
        texts, "node"
    )
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_edges, "src long, dst long"
    )


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "label")
    merged = skew_join(labels, components, ["label"], "left")
    return materialize(
        merged.select("node", coalesce("component", "label").alias("label"))
    )


def _count_partitions(condition: Column, partition_weight: int) -> Column:
    """Count the partitions of `partition_weight` needed for a group's texts matching `condition`."""
    return ceil(
        F.sum(when(condition, col("size") + TEXT_OVERHEAD_WEIGHT).otherwise(0))
        / partition_weight
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _compute_lsh_sketches(
    texts: pa.Array, similarity: SimilarityConfig
) -> ColumnArrays:
    bags = ShingleBags.of(texts, similarity.shingle_words)
    signatures = compute_signatures(bags, similarity.bands * similarity.band_size)
    return bags.sizes, list(hash_bands(signatures, similarity.bands))


def _explode_shingles(batch: pa.RecordBatch, width: int) -> ColumnArrays:
    row_indices, elements = ShingleBags.of(batch["text"], width).elements()
    return batch["node"].to_numpy()[row_indices], elements
