"""Word shingling, MinHash signatures, and pairwise filters for near-duplicate detection."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import xxhash

from heatboard.llm.batches import PRODUCT_CELLS, find_run_starts

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BATCH = 512

Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for documents whose word-shingle Jaccard similarity is at least `threshold`.

    A signature stores one byte from each of `n_hashes` minimum hashes, in bands of `band_rows`
    bytes. A pair is a candidate if it matches on one of the first `n_bands` bands and on any other
    band. A pair at the threshold is missed with probability at most `miss_probability`. Signatures
    are compared `batch_size` bytes at a time, and a pair is pruned once the posterior probability
    that it meets the threshold falls below that batch's share of `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    n_hashes: int = 256
    band_rows: int = 5
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self._band_miss(self.all_bands) > self.miss_probability:
            raise ValueError("More bands are needed; raise n_hashes or lower band_rows")

    @property
    def all_bands(self) -> int:
        """The total number of bands in a signature."""
        return self.n_hashes // self.band_rows

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of leading bands that meets `miss_probability` at the threshold."""
        return next(n for n in count(1) if self._band_miss(n) <= self.miss_probability)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching bytes a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches in n bytes give the match probability a Beta(m + 1,
        n - m + 1) posterior. Its mass above p equals the probability of at most m successes in
        n + 1 trials.
        """
        match_prob = self.threshold + (1 - self.threshold) / 256
        sample_sizes = range(self.batch_size, self.n_hashes + 1, self.batch_size)
        alpha = self.miss_probability / len(sample_sizes)
        return [
            sum(p < alpha for p in _binomial_cdf(n + 1, match_prob))
            for n in sample_sizes
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.n_hashes, np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text.

        A text shorter than `shingle_words` yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        state = np.zeros(len(words) - max(width - 1, 0), np.uint64)
        for offset in range(width):
            state = (state + hashes[offset : offset + len(state)]) * HASH_MULTIPLIER
            state ^= state >> 32
        state.sort()
        return state[find_run_starts(state)]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the second-lowest byte of the minimum shingle hash under each permutation."""
        minima = np.full(self.n_hashes, 0xFFFFFFFF, np.uint32)
        values = shingles.astype(np.uint32)
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            permuted = (
                values[start : start + SHINGLES_PER_BATCH, None] * self._multipliers
            )
            np.minimum(minima, permuted.min(axis=0), out=minima)
        return (minima >> 8).astype(np.uint8).tobytes()

    def survival_test(self, signatures: list[bytes], _tile_starts: np.ndarray) -> Test:
        """Build a filter that accepts pairs not pruned by sequential signature comparison."""
        matrix = self._matrix(signatures)

        def passes_pruning(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            active = np.arange(len(left))
            matches = np.zeros(len(left), np.int64)
            for batch_idx, min_matches in enumerate(self.least_matches):
                batch = matrix[
                    :, batch_idx * self.batch_size : (batch_idx + 1) * self.batch_size
                ]
                matches += np.count_nonzero(
                    batch[left[active]] == batch[right[active]], axis=1
                )
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            return np.bincount(active, minlength=len(left)) > 0

        return passes_pruning

    def link_test(self, texts: list[bytes], tile_starts: np.ndarray) -> Test:
        """Build a filter that accepts pairs passing the signature, band and exact Jaccard checks."""
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = [self.signature(shingles) for shingles in shingle_sets]
        pair_filters = (
            self.survival_test(signatures, tile_starts),
            self._band_test(signatures),
            self._exact_test(shingle_sets, tile_starts),
        )

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = np.ones(len(left), bool)
            for pair_filter in pair_filters:
                passed[passed] = pair_filter(left[passed], right[passed])
            return passed

        return is_near_duplicate

    def _matrix(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.n_hashes)

    def _band_miss(self, n_leading: int) -> float:
        """Return the probability that a pair at the threshold is not an LSH candidate.

        A pair is missed if it matches on none of the leading bands, or on only one band overall.
        """
        p = self.threshold**self.band_rows
        return (1 - p) ** n_leading + n_leading * p * (1 - p) ** (self.all_bands - 1)

    def _band_test(self, signatures: list[bytes]) -> Test:
        banded = self._matrix(signatures)[:, : self.all_bands * self.band_rows]
        bands = banded.copy().view(f"V{self.band_rows}")

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = bands[left] == bands[right]
            return matches[:, : self.n_bands].any(axis=1) & (matches.sum(axis=1) > 1)

        return is_candidate

    def _exact_test(self, sets: list[np.ndarray], tile_starts: np.ndarray) -> Test:
        sizes = np.array([len(s) for s in sets])
        bitsets = _shared_shingle_bitsets(sets, tile_starts)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        chunk_size = max(PRODUCT_CELLS // bitsets.shape[1], 1)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            for i in range(0, len(left), chunk_size):
                shared_bits = (
                    bitsets[left[i : i + chunk_size]]
                    & bitsets[right[i : i + chunk_size]]
                )
                overlap[i : i + chunk_size] = np.bitwise_count(shared_bits).sum(axis=1)
            union = sizes[left] + sizes[right] - overlap
            return (overlap > 0) & (
                threshold.denominator * overlap >= threshold.numerator * union
            )

        return meets_threshold


def _binomial_cdf(n_trials: int, probability: float) -> list[float]:
    log_p = math.log(probability)
    log_q = math.log1p(-probability)
    log_pmf = (
        math.log(math.comb(n_trials, k)) + k * log_p + (n_trials - k) * log_q
        for k in range(n_trials + 1)
    )
    return list(accumulate(map(math.exp, log_pmf)))


def _shared_shingle_bitsets(
    sets: list[np.ndarray], tile_starts: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles found in at least two sets of its tile."""
    rows, columns = [], []
    for start, end in pairwise([*tile_starts, len(sets)]):
        tile = sets[start:end]
        _, inverse, counts = np.unique(
            np.concatenate(tile), return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        rows.append(np.arange(start, end).repeat([len(s) for s in tile])[is_shared])
        columns.append((np.cumsum(counts > 1) - 1)[inverse[is_shared]])
    rows = np.concatenate(rows)
    columns = np.concatenate(columns)
    bitsets = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return bitsets
