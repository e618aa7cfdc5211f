"""Exact multiset overlap for the small set of texts in a single tile."""

import numpy as np
from pyspark.sql import Column

from wattlake.llm.arrays import is_run_start
from wattlake.llm.bag_minhash import ShingleBags

MAX_MATRIX_CELLS = 4_000_000
# Prevents rounding errors from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-6


def min_required_overlap(
    combined_size: np.ndarray | Column, threshold: float
) -> np.ndarray | Column:
    """Return the overlap two multisets of `combined_size` need to reach a Jaccard `threshold`."""
    return combined_size * (threshold / (1 + threshold)) - TOLERANCE


def cluster_by_similarity(bags: ShingleBags, threshold: float) -> np.ndarray:
    """Label each bag with the lowest index in its connected component of the similarity graph."""
    adjacency = compute_pairwise_overlaps(bags) >= min_required_overlap(
        np.add.outer(bags.sizes, bags.sizes), threshold
    )
    labels = np.full(len(bags.sizes), -1)
    for root in range(len(labels)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def compute_pairwise_overlaps(bags: ShingleBags) -> np.ndarray:
    """Compute the intersection size of each pair of distinct bags by matrix multiplication."""
    rows, elements = bags.elements()
    sort_order = np.argsort(elements)
    is_first_occurrence = is_run_start(elements[sort_order])
    is_shared = ~(is_first_occurrence & np.roll(is_first_occurrence, -1))
    rows = rows[sort_order[is_shared]]
    columns = np.cumsum(is_first_occurrence[is_shared]) - 1

    num_bags = len(bags.sizes)
    num_shared = np.count_nonzero(is_first_occurrence & is_shared)
    overlaps = np.zeros((num_bags, num_bags), np.int32)
    chunk_size = MAX_MATRIX_CELLS // num_bags
    for start in range(0, num_shared, chunk_size):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (num_bags, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[chunk_slice], columns[chunk_slice] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
