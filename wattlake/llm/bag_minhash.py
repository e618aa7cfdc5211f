"""BagMinHash signatures for estimating the weighted Jaccard similarity of shingle multisets.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", KDD 2018. Each unit of a
shingle's count has a Poisson process whose arrivals are assigned to random signature components.
Each component stores its earliest arrival time. The unit processes are the leaves of a tree whose
internal nodes represent count ranges, so a range whose first arrival is past the time horizon is
pruned in one step.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from wattlake.llm.arrays import GOLDEN_GAMMA, mix64, positions_in_groups, hash_windows
from wattlake.llm.words import TokenizedTexts

# Time is measured in integer ticks so that results do not depend on summation order.
TICKS_PER_UNIT = 2**40
EMPTY_SIGNATURE_VALUE = np.iinfo(np.int64).max
# A shingle's hash and its text's row index are packed into one 64-bit key.
SHINGLE_BITS = 50
POINTS_PER_STEP = 16_384


class ShingleBags(NamedTuple):
    """The distinct `shingles` of each text, with their `counts` and text indices (`rows`)."""

    rows: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of `width` words. A shorter text yields one, or none if it has no words."""
        words = TokenizedTexts(texts)
        word_hashes, positions = words.padded_hashes(gap=width)
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = np.repeat(words.bounds[:-1], sizes) + positions_in_groups(sizes)
        hashes = hash_windows(word_hashes, width)[positions[starts]] >> (
            64 - SHINGLE_BITS
        )
        keys = (words.rows[starts].astype(np.uint64) << SHINGLE_BITS) | hashes
        keys, counts = np.unique(keys, return_counts=True)
        rows = (keys >> SHINGLE_BITS).astype(np.int64)
        return cls(rows, keys & (2**SHINGLE_BITS - 1), counts, sizes)

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each numbered shingle occurrence.

        The resulting sets have the same overlap as the original multisets.
        """
        occurrence_idx = positions_in_groups(self.counts).astype(np.uint64)
        hashes = np.repeat(self.shingles, self.counts) + occurrence_idx * GOLDEN_GAMMA
        return np.repeat(self.rows, self.counts), hashes.view(np.int64)


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a signature of `size` components per bag, all `EMPTY_SIGNATURE_VALUE` if it is empty.

    Arrivals are sampled up to a time horizon that completes about 95% of signatures. The rest
    are retried with the horizon doubled. Later arrivals cannot change a complete signature.
    """
    signatures = np.full((len(bags.sizes), size), EMPTY_SIGNATURE_VALUE)
    horizons = (
        TICKS_PER_UNIT * size * (np.log(size) + 3) / np.maximum(bags.sizes, 1)
    ).astype(np.int64)
    is_incomplete = bags.sizes > 0
    while is_incomplete.any():
        _update_earliest_arrivals(
            signatures,
            horizons,
            *_find_leaves_before_horizon(bags, is_incomplete[bags.rows], horizons),
        )
        is_incomplete &= signatures.max(axis=1) == EMPTY_SIGNATURE_VALUE
        horizons *= 2
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band."""
    num_rows, size = signatures.shape
    hashes = mix64(
        signatures.view(np.uint64) + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        hashes.reshape(num_rows, num_bands, size // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _find_leaves_before_horizon(
    bags: ShingleBags, mask: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the row, seed and first arrival of unit processes that may start before the horizon.

    The top level of the tree covers the count ranges (0, 1], (1, 2], (2, 4] and so on. A random
    half of each range inherits its first arrival, and the other half's follows after an
    exponential wait. Random draws do not depend on the shingle's count, which only prunes the tree.
    """
    rows = bags.rows[mask]
    counts = bags.counts[mask]
    root_seeds = mix64(bags.shingles[mask])
    leaves = [(rows, root_seeds, _to_exponential_waits(root_seeds))]

    num_ranges = np.frexp(counts - 1)[1]
    shingle_idx = np.repeat(np.arange(len(rows)), num_ranges)
    low = 1 << positions_in_groups(num_ranges)
    width = low
    seeds = mix64(root_seeds[shingle_idx] ^ low.astype(np.uint64))
    times = _to_exponential_waits(seeds) // width
    while len(shingle_idx):
        is_active = (low < counts[shingle_idx]) & (times <= horizons[rows[shingle_idx]])
        is_leaf = is_active & (width == 1)
        is_internal = is_active & (width > 1)
        leaves.append((rows[shingle_idx[is_leaf]], seeds[is_leaf], times[is_leaf]))
        shingle_idx = shingle_idx[is_internal]
        low = low[is_internal]
        seeds = seeds[is_internal]
        times = times[is_internal]
        half_width = width[is_internal] // 2
        early_seeds = mix64(seeds + 1)
        late_seeds = mix64(seeds + 2)
        shift = half_width * (mix64(seeds + 3) & 1).astype(np.int64)
        shingle_idx = np.tile(shingle_idx, 2)
        width = np.tile(half_width, 2)
        seeds = np.append(early_seeds, late_seeds)
        low = np.append(low + shift, low + half_width - shift)
        times = np.append(
            times, times + _to_exponential_waits(late_seeds) // half_width
        )
    return [np.concatenate(column) for column in zip(*leaves)]


def _update_earliest_arrivals(
    signatures: np.ndarray,
    horizons: np.ndarray,
    rows: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
) -> None:
    """Advance the unit processes to the horizon, updating `signatures` in place.

    As fewer processes remain active, each step samples more arrivals per process.
    """
    size = signatures.shape[1]
    while len(active_idx := np.flatnonzero(times <= horizons[rows])):
        rows = rows[active_idx]
        seeds = seeds[active_idx]
        times = times[active_idx]
        steps = np.arange(
            1, 2 + min(size, POINTS_PER_STEP // len(active_idx)), dtype=np.uint64
        )
        counters = seeds + steps[:, None] * GOLDEN_GAMMA
        draws = mix64(counters)
        waits = _to_exponential_waits(draws)
        next_arrivals = times + (waits.cumsum(axis=0) if len(steps) > 1 else waits)
        arrivals = next_arrivals - waits
        arrivals[arrivals > horizons[rows]] = EMPTY_SIGNATURE_VALUE
        components = ((draws & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(
            signatures.ravel(), (rows * size + components).ravel(), arrivals.ravel()
        )
        seeds, times = counters[-1], next_arrivals[-1]


def _to_exponential_waits(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each draw to an exponential waiting time (rate 1), in ticks."""
    uniform = ((draws >> 24).view(np.int64) + 0.5) / 2**40
    return (np.log(uniform) * -TICKS_PER_UNIT).astype(np.int64)
