"""DartMinHash signatures (Christiani, 2020) of texts represented as weighted sets of word shingles.

Each element defines a weight-by-rank plane of pseudorandom points ("darts"), averaging one per unit area. A dart hits
a set if it falls within the weight of the corresponding element. Each dart is hashed to one signature bucket, which
keeps the minimum-rank dart. Two sets then match in a bucket with probability equal to their weighted Jaccard
similarity. Only the lowest-rank darts are generated, so a signature of length k costs the set's total weight plus
k log k, rather than their product.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabstand.llm.workers import lengths_to_offsets, expand_run_lengths

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_DART_COUNT_BY_DRAW = np.searchsorted(
    _POISSON_CDF * 2**_DRAW_BITS, np.arange(2**_DRAW_BITS) + 0.5
).astype(np.uint8)
_NO_DART = np.iinfo(np.uint64).max
_STRIP_BITS = 8


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets in CSR layout: each set's distinct elements, their positive weights, and set offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def unit_hashes(self) -> pa.ListArray:
        """Expand integer weights into one hash per unit of weight.

        The unweighted Jaccard similarity of these hashes equals the weighted Jaccard similarity of the sets.
        """
        element_idx, unit_idx = expand_run_lengths(self.weights)
        hashes = self.elements[element_idx] + unit_idx.view(np.uint64) * _GOLDEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.weights)[self.offsets].astype(np.int32),
            hashes.view(np.int64),
        )


def shingle_counts(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return the hashes of each text's lowercased word shingles, weighted by frequency.

    A text with fewer than `shingle_size` words produces a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.utf8_lower(texts))
    )
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_counts = pc.list_value_length(word_lists).to_numpy()

    text_idx, _ = expand_run_lengths(word_counts)
    padded_hashes = np.zeros(len(words) + len(texts) * shingle_size, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    padded_hashes[np.arange(len(words)) + text_idx * shingle_size] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(padded_hashes, shingle_size)
    )

    shingles_per_text = np.maximum(word_counts - shingle_size + 1, 1)
    starts = lengths_to_offsets(word_counts + shingle_size)
    offsets = lengths_to_offsets(shingles_per_text)
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, shingles_per_text)
        ]
    )
    is_run_start = np.concatenate(
        [[True], sorted_shingles[1:] != sorted_shingles[:-1], [True]]
    )
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        sorted_shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Compute one signature of `num_hashes` dart fingerprints per set.

    The rank axis is scanned in strips that double in height. Each strip is split along the weight axis into unit-area
    regions with Poisson-distributed dart counts. A set is complete after the first strip that leaves no bucket empty.
    """
    set_sizes = np.diff(sets.offsets)
    signatures = np.full((len(set_sizes), num_hashes), _NO_DART)
    set_idx, _ = expand_run_lengths(set_sizes)
    elements = _mix_bits(sets.elements + np.uint64(seed))
    weights = sets.weights
    for strip in count():
        if not len(set_idx):
            break
        widths = weights * 2.0**strip
        element_idx, column_idx = expand_run_lengths(np.ceil(widths).astype(np.int64))
        region_hashes = _mix_bits(
            elements[element_idx]
            + (column_idx << _STRIP_BITS | strip).view(np.uint64) * _GOLDEN
        )
        region_idx, dart_idx = expand_run_lengths(
            _DART_COUNT_BY_DRAW[region_hashes.astype(np.uint16)]
        )
        darts = _mix_bits(
            region_hashes[region_idx] + dart_idx.view(np.uint64) * _GOLDEN
        )
        if np.any(widths != np.ceil(widths)):
            is_hit = (
                column_idx[region_idx] + _mix_bits(darts) / 2.0**64
                < widths[element_idx[region_idx]]
            )
            darts = darts[is_hit]
            region_idx = region_idx[is_hit]
        buckets = darts.astype(np.uint32).astype(np.int64) * num_hashes >> 32
        ranks = darts >> np.uint64(_STRIP_BITS) | np.uint64(strip << 64 - _STRIP_BITS)
        np.minimum.at(
            signatures.ravel(),
            (set_idx * num_hashes)[element_idx[region_idx]] + buckets,
            ranks,
        )

        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_idx]
        set_idx = set_idx[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band.

    Each dart maps to a single signature bucket, so different bands do not share keys.
    """
    return _combine_hashes(signatures.reshape(len(signatures), num_bands, -1)).view(
        np.int64
    )


def _combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes along the last axis into one order-sensitive hash."""
    combined = np.zeros(hashes.shape[:-1], np.uint64)
    for i in range(hashes.shape[-1]):
        combined *= _GOLDEN
        combined += hashes[..., i]
    return _mix_bits(combined)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values ^ values >> np.uint64(30)
    values *= _FIRST_MIXER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIXER
    values ^= values >> np.uint64(31)
    return values
