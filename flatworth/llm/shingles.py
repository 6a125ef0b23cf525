"""Task-level kernels for the Jaccard join: shingle sets, prefix signatures and exact overlaps."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from flatworth.llm.arrays import lengths_to_offsets, from_list_array, concat_ranges
from flatworth.llm.words import WordOffsets, ngram_hashes

_LOWERCASE_TABLE = bytes(range(256)).lower()
# Minimum frequencies (number of sets) at which shingles are indexed as pairs and as triples.
_PAIRS_FROM, _TRIPLES_FROM = 32, 1024


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as ``(offsets, values)``."""
    words = WordOffsets(texts, _LOWERCASE_TABLE)
    hashes = words.hashes()
    ngrams = np.zeros_like(hashes)
    ngrams[: max(len(hashes) - width + 1, 0)] = ngram_hashes(hashes, width)
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        start, end = words.bounds[short_idx : short_idx + 2]
        ngrams[start] = ngram_hashes(hashes[start:end], end - start)[0]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = ngrams[concat_ranges(words.bounds[:-1], counts)]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return lengths_to_offsets(is_first)[offsets], shingles[is_first[:-1]]


def min_overlap[Size: (int, np.ndarray)](size: Size, threshold: Fraction) -> Size:
    """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
    return -(-size * threshold.numerator // threshold.denominator)


def prefix_signatures(
    shingles: np.ndarray, frequencies: np.ndarray, size: int, threshold: Fraction
) -> np.ndarray:
    """Compute prefix-filter signatures from a set's shared shingles, given in the global order.

    Any matching set shares at least one signature. Frequent shingles are bucketed by frequency class and hash,
    and each k-combination within a bucket forms a signature. A set with none of these signatures contains at
    most k - 1 of the bucket's shingles, so each additional shingle is a guaranteed mismatch. The prefix is
    extended until it guarantees more mismatches than the threshold allows.

    The bucket count grows with the set size, which limits the combinations while keeping the required mismatch
    count reachable. Sizes are therefore grouped into bands, and a set emits signatures for every band that
    could contain a smaller match.
    """
    overlap = min_overlap(size, threshold)
    misses_needed = max(len(shingles) - overlap + 1, 0)
    n_rare = min(np.searchsorted(frequencies, _PAIRS_FROM), misses_needed)
    signatures = shingles[:n_rare].view(np.uint64).tolist()
    if n_rare < misses_needed:
        frequent = list(
            zip(
                shingles[n_rare:].view(np.uint64).tolist(),
                frequencies[n_rare:].tolist(),
            )
        )
        for band in range(overlap.bit_length(), size.bit_length() + 1):
            # Up to three shingles per bucket add no mismatch, and their total must stay below the minimum overlap.
            n_buckets = math.floor(threshold * 2 ** (band - 1) / 4)
            signatures += _combination_signatures(
                frequent, misses_needed - n_rare, n_buckets
            )
    return np.unique(np.array(signatures, np.uint64)).view(np.int64)


def _combination_signatures(
    frequent: list[tuple[int, int]], misses_needed: int, n_buckets: int
) -> list[int]:
    if not n_buckets:
        return [shingle for shingle, _ in frequent[:misses_needed]]
    buckets, signatures = defaultdict(list), []
    for shingle, frequency in frequent:
        k = 2 if frequency < _TRIPLES_FROM else 3
        bucket = buckets[k, shingle % n_buckets]
        signatures += [
            (shingle + sum(others)) % 2**64 for others in combinations(bucket, k - 1)
        ]
        bucket.append(shingle)
        misses_needed -= len(bucket) >= k
        if not misses_needed:
            break
    return signatures


def verify_candidates(
    tile: pa.RecordBatch, threshold: Fraction, among_hosts: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Check each set's exact Jaccard similarity against the hosts (indexed rows) that share a signature with it.

    Returns, for each row, the representative row of its connected component and the number of matching documents.
    """
    is_host = tile["is_host"].to_numpy(zero_copy_only=False)
    host_rows = np.flatnonzero(is_host)
    sizes = tile["size"].to_numpy()
    copies = tile["copies"].to_numpy()
    signatures = _Incidence(tile["signatures"], is_host)
    shingles = _Incidence(tile["shingles"], is_host)
    hosts_by_signature = _build_bit_matrix(
        signatures.values, signatures.hosts, signatures.n_values, len(host_rows)
    )
    shingles_by_host = _build_bit_matrix(
        shingles.hosts, shingles.values, len(host_rows), shingles.n_values
    )

    components = np.arange(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(~is_host | among_hosts):
        candidate_bits = np.bitwise_or.reduce(hosts_by_signature[signatures.of(row)])
        candidates = np.flatnonzero(
            np.unpackbits(candidate_bits.view(np.uint8), bitorder="little")
        )
        if is_host[row]:
            candidates = candidates[host_rows[candidates] < row]
        if not len(candidates):
            continue
        row_bits = _build_bit_matrix(0, shingles.of(row), 1, shingles.n_values)
        intersection = np.bitwise_count(shingles_by_host[candidates] & row_bits).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[row] + sizes[host_rows[candidates]] - intersection
        matches = host_rows[
            candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
        ]
        match_counts[row] += copies[matches].sum()
        match_counts[matches] += copies[row]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[components[matches]] = True
        components[merge_mask[components]] = components[row]
    return components, match_counts


class _Incidence:
    """Hash lists encoded as dense IDs over the hashes that occur in host rows.

    ``hosts`` and ``values`` are parallel arrays of (host index, hash ID) pairs.
    """

    def __init__(self, hash_lists: pa.ListArray, is_host: np.ndarray):
        self._bounds, hashes = from_list_array(hash_lists)
        lengths = np.diff(self._bounds)
        host_hashes, self.values = np.unique(
            hashes[np.repeat(is_host, lengths)], return_inverse=True
        )
        self.hosts = np.repeat(np.arange(is_host.sum()), lengths[is_host])
        self.n_values = len(host_hashes)
        self._numbers = np.searchsorted(host_hashes, hashes) % len(host_hashes)
        self._is_known = host_hashes[self._numbers] == hashes

    def of(self, row: int) -> np.ndarray:
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        return self._numbers[row_slice][self._is_known[row_slice]]


def _build_bit_matrix(
    rows: np.ndarray | int, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a bit matrix packed into 64-bit words, with the given positions set. Positions must be distinct."""
    words_per_row = -(-n_columns // 64)
    words = np.zeros(n_rows * words_per_row, "<u8")
    np.add.at(
        words,
        rows * words_per_row + (columns >> 6),
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    return words.reshape(n_rows, words_per_row)
