"""Substring deduplication using the compacted De Bruijn graph of a corpus.

Each window of k consecutive words is an edge from the node of its first k - 1 words to the node
of its last k - 1, so each text is a walk. A node is a junction if walks enter or leave it by
different edges, with the start or end of a text counting as a distinct edge. Junctions are
connected by nonbranching paths, which a walk traverses either in full or not at all. A window is
therefore a duplicate if and only if its path is, and one row can represent a span of any length.

Junction-based compaction follows Minkin, Pham and Medvedev, "TwoPaCo", Bioinformatics 2017.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    make_valid_utf8,
    sort_array,
    struct,
)

from wattlake.llm.arrays import is_in, mix64, sliding_reduce, is_run_start, hash_windows
from wattlake.llm.batches import ColumnArrays, flat_map_texts, iter_slices
from wattlake.llm.rows import (
    ROW_STRUCT_COLUMN,
    pack_columns,
    row_key,
    unpack_columns,
    with_group_summary,
)
from wattlake.llm.words import TokenizedTexts
from wattlake.sources.scratch import materialize, shuffles_released

WINDOW_WORDS = 20
# Placeholder context hash that marks a minimizer as unresolved regardless of its other contexts.
UNRESOLVED_SENTINEL = np.iinfo(np.int64).min

PATH_SCHEMA = "digest binary, doc long, variant long, start int, end int"
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every sequence of `window` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text.
    Windows are matched against the original input. Each word is removed with its trailing
    whitespace, and the rest of the text is preserved. Adds `n_words`, `n_removed` and
    `removed_spans` (half-open ranges of word indices).

    All rows are returned. Null, empty and short texts are unchanged. Rows with a null id are
    ordered last. Duplicate rows count as one document and get the same result; different texts
    sharing an id are ordered by checksum. Existing columns with the added names are overwritten.
    """
    if window < 2:
        raise ValueError("A window needs at least two words.")
    texts = pack_columns(
        docs, doc=row_key("doc_id", "text"), text=make_valid_utf8("text")
    )
    # All joins below use exactly these columns, so Spark reuses a single shuffle of the texts.
    texts = texts.withColumn(
        ROW_STRUCT_COLUMN, col(ROW_STRUCT_COLUMN).dropFields("text")
    )

    with shuffles_released(docs.sparkSession):
        unresolved = materialize(_find_unresolved_minimizers(texts, window))
    repeats = _find_repeated_paths(
        texts, _find_junctions(texts, unresolved, window), window
    )
    schema = f"{texts.select(ROW_STRUCT_COLUMN).schema.toDDL()}, {RESULT_SCHEMA}"
    deduplicated = flat_map_texts(
        texts.join(repeats, "doc", "left"), _remove_spans_from_batch, schema
    )
    return unpack_columns(
        deduplicated, **{name: col(name) for name in deduplicated.columns[1:]}
    )


def _find_unresolved_minimizers(texts: DataFrame, k: int) -> DataFrame:
    """Return each document's `minimizers` whose nodes may be junctions.

    Equal nodes have the same minimizer. If all occurrences of a minimizer have the same context,
    none of its nodes branches. This rules out unique text and the interior of duplicate spans
    using about one row per seven words.
    """
    # Sort so that retried tasks form identical batches, since shuffle keys depend on the batching.
    sorted_texts = texts.select("doc", "text").sortWithinPartitions("doc", "text")
    occurrences = sorted_texts.mapInArrow(
        partial(_extract_minimizer_rows, k=k),
        "minimizer long, spread long, around long, doc long",
    )
    by_minimizer = Window.partitionBy("minimizer", "spread")
    min_context = F.min("around").over(by_minimizer)
    max_context = F.max("around").over(by_minimizer)
    return (
        occurrences.withColumn(
            "unsettled",
            (min_context != max_context) | (min_context == UNRESOLVED_SENTINEL),
        )
        .filter("unsettled")
        .groupBy("doc")
        .agg(collect_set("minimizer").alias("minimizers"))
    )


def _find_junctions(texts: DataFrame, unresolved: DataFrame, k: int) -> DataFrame:
    """Return each document's `junctions`: nodes with multiple incoming or outgoing edges."""
    visits = flat_map_texts(
        texts.join(unresolved, "doc"),
        partial(_extract_node_rows, k=k),
        "node long, edges long, doc long",
    )
    is_junction = F.min("edges") != F.max("edges")
    junction_visits = with_group_summary(
        visits, "node", spread_by="doc", having=is_junction
    )
    return junction_visits.groupBy("doc").agg(collect_set("node").alias("junctions"))


def _find_repeated_paths(texts: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    """Return each document's `repeats`: nonbranching paths that have an earlier occurrence.

    Paths are compared by a digest of their actual words, so a collision among the graph's short
    hashes can split a path but cannot cause a word to be removed.
    """
    walks = texts.join(junctions, "doc", "left")
    paths = flat_map_texts(walks, partial(_extract_path_rows, k=k), PATH_SCHEMA)
    position = struct("doc", "variant", "start")
    repeated = with_group_summary(
        paths, "digest", spread_by="doc", having=count("*") > 1, first=F.min(position)
    )
    duplicates = repeated.filter(position > col("first"))
    span = struct("variant", "start", "end")
    return duplicates.groupBy("doc").agg(sort_array(collect_set(span)).alias("repeats"))


class _DocumentWalks:
    """The graph nodes of a batch of texts, in order. Node i starts at word `firsts[i]`."""

    def __init__(self, batch: pa.RecordBatch, k: int) -> None:
        self.words = TokenizedTexts(batch["text"])
        self.firsts = self.words.window_starts(k - 1)
        self.rows = self.words.rows[self.firsts]
        self.docs = batch["doc"].to_numpy()[self.rows]
        self._k, self._gram = k, max(1, 2 * k // 5)
        self._tokens, slots = self.words.padded_hashes(gap=k)
        self._slots = slots[self.firsts]

    def nodes(self) -> np.ndarray:
        return self._hashes(self._k - 1)[self._slots]

    def edge_pairs(self) -> np.ndarray:
        """Return a combined hash of each node's incoming and outgoing edge."""
        return self._hashes(self._k + 1)[self._slots - 1]

    def minimizers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of each node's lowest-hash n-gram, leftmost on a tie."""
        ngram_hashes = self._hashes(self._gram)
        sort_keys = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes))
        positions = (
            sliding_reduce(sort_keys, self._k - self._gram, np.minimum)[self._slots]
            & 0xFFFFFFFF
        )
        return ngram_hashes[positions], positions

    def surroundings(self, positions: np.ndarray) -> np.ndarray:
        """Hash the context of each minimizer at `positions`: all words sharing an edge with it."""
        radius = self._k - self._gram
        return self._hashes(self._gram + 2 * radius)[positions - radius]

    def _hashes(self, width: int) -> np.ndarray:
        return hash_windows(self._tokens, width).view(np.int64)


def _extract_minimizer_rows(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per minimizer and document.

    A minimizer that repeats within a batch is marked unresolved immediately. One of its rows
    stays unsalted to propagate this to occurrences from other batches. The rest are salted by
    document, so that a common phrase does not cause partition skew.
    """
    for batch in filter(len, batches):
        chunks = []
        for row_slice in iter_slices(batch["text"]):
            walks = _DocumentWalks(batch[row_slice], k)
            minimizers, positions = walks.minimizers()
            is_new = is_run_start(positions)
            chunks.append(
                [
                    minimizers[is_new],
                    walks.surroundings(positions[is_new]),
                    walks.docs[is_new],
                ]
            )
        occurrences = np.concatenate(chunks, axis=1)
        minimizer, context_hash, doc = occurrences[
            :, np.argsort(occurrences[0], kind="stable")
        ]
        is_first = is_run_start(minimizer)
        is_unique = is_first & np.roll(is_first, -1)
        columns = {
            "minimizer": minimizer,
            "spread": np.where(is_first, 0, doc),
            "around": np.where(is_unique, context_hash, UNRESOLVED_SENTINEL),
            "doc": doc,
        }
        yield pa.record_batch(columns).filter(is_run_start(minimizer, doc))


def _extract_node_rows(batch: pa.RecordBatch, k: int) -> ColumnArrays:
    """Return the distinct (node, edge pair, document) rows for unresolved nodes."""
    walks = _DocumentWalks(batch, k)
    is_unresolved = is_in(
        walks.minimizers()[0], batch["minimizers"].flatten().to_numpy()
    )
    nodes, edges, docs = (
        c[is_unresolved] for c in (walks.nodes(), walks.edge_pairs(), walks.docs)
    )
    _, unique_indices = np.unique(
        edges ^ mix64(docs.view(np.uint64)).view(np.int64), return_index=True
    )
    return nodes[unique_indices], edges[unique_indices], docs[unique_indices]


def _extract_path_rows(batch: pa.RecordBatch, k: int) -> ColumnArrays:
    """Split each walk at its junctions and return the text digest and location of each path."""
    walks = _DocumentWalks(batch, k)
    is_start = is_run_start(walks.rows)
    is_junction = is_in(walks.nodes(), batch["junctions"].flatten().to_numpy())
    boundaries = np.flatnonzero(is_junction | is_start | np.roll(is_start, -1))
    in_same_text = ~is_start[boundaries[1:]]
    start_nodes = boundaries[:-1][in_same_text]
    end_nodes = boundaries[1:][in_same_text]
    rows = walks.rows[start_nodes]
    starts = walks.firsts[start_nodes]
    ends = walks.firsts[end_nodes] + k - 1

    text, offsets = walks.words.single_spaced()
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = [
        hashlib.blake2b(text[start:end], digest_size=16).digest()
        for start, end in byte_ranges
    ]
    checksums = np.array([zlib.crc32(text) for text in walks.words.texts])
    doc_starts = walks.words.bounds[rows]
    return (
        digests,
        walks.docs[start_nodes],
        checksums[rows],
        starts - doc_starts,
        ends - doc_starts,
    )


def _remove_spans_from_batch(batch: pa.RecordBatch) -> ColumnArrays:
    words = TokenizedTexts(batch["text"])
    texts, removed_spans = [], []
    for row, (text, repeats) in enumerate(
        zip(words.texts, batch["repeats"].to_pylist())
    ):
        spans = _merge_spans(repeats, zlib.crc32(text)) if repeats else []
        if spans:
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(starts - words.text_starts[row], len(text))
            boundaries = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
            text = b"".join(
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        texts.append(text)
        removed_spans.append(spans)
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return (
        batch[ROW_STRUCT_COLUMN],
        pa.array(texts, pa.string(), mask=is_null),
        words.counts,
        n_removed,
        removed_spans,
    )


def _merge_spans(repeats: list[dict], checksum: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans in the sorted `repeats` for the text with `checksum`."""
    spans = []
    for repeat in repeats:
        if repeat["variant"] == checksum:
            should_merge = spans and repeat["start"] <= spans[-1][1]
            spans.append(
                (spans.pop()[0] if should_merge else repeat["start"], repeat["end"])
            )
    return spans
