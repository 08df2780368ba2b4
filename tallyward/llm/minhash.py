"""Text shingling and MinHash half-keys for locality-sensitive hashing (LSH) with tensored banding."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyward.llm.batches import (
    iter_text_chunks,
    mix64,
    find_run_starts,
    make_text_udf,
    hash_words,
)

PARITY_WORDS = 16

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the `words`-word shingle sets must have a Jaccard similarity of at least `threshold`."""

    threshold: float = 0.8
    words: int = 5

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic so exact ties pass."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size.cast("long") * ratio.denominator
            >= union_size * ratio.numerator
        )

    def links(
        self, intersection_size: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether two sets meet the threshold, given their sizes and the size of their intersection."""
        return self.reached(intersection_size, size + other_size - intersection_size)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with `half_keys` left and `half_keys` right half-keys, each built from `rows` minhashes.

    Each (left, right) pair of half-keys forms the key for one hash table (Andoni and Indyk, 2006). The
    defaults give 256 tables of 8 rows from 128 minhashes, whereas independent bands would need 2,048.
    """

    half_keys: int = 16
    rows: int = 4
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket: by default 4e-4 at 0.8, 1.5e-5 at 0.85, 8e-8 at 0.9."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.half_keys) ** 2

    def keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the left and right half-keys as an array of shape `(len(shingle_sets), 2, half_keys)`."""
        num_hashes = 2 * self.half_keys * self.rows
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(num_hashes, 1), dtype=np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingle_set in zip(signatures, shingle_sets):
            odd_hashes = shingle_set.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                permuted = multipliers * odd_hashes[start : start + _SHINGLES_PER_STEP]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = mix64(np.arange(1, 2 * self.half_keys + 1, dtype=np.uint64))
        for band_row in np.split(signatures, self.rows, axis=1):
            keys = mix64(keys ^ band_row)
        return keys.reshape(len(shingle_sets), 2, self.half_keys)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct `width`-word shingles. A shorter text is one shingle."""
    word_hashes, offsets = hash_words(texts)
    ngram_hashes = [word_hashes]
    for length in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[length:])
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        length = max(1, min(width, end - start))
        sorted_hashes = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def sketch(text: Column, width: int, banding: TensoredBanding) -> Column:
    """Compute the `size`, 128-bit `digest`, and `left` and `right` half-keys of a text's shingle set."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        keys = banding.keys(shingle_sets)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * banding.half_keys
        fields = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "left": pa.ListArray.from_arrays(
                offsets, keys[:, 0].astype(np.int64).ravel()
            ),
            "right": pa.ListArray.from_arrays(
                offsets, keys[:, 1].astype(np.int32).ravel()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return make_text_udf(
        compute_sketches, "size long, digest binary, left array<long>, right array<int>"
    )(text)


def shingles(text: Column, width: int) -> Column:
    """Compute a text's `shingles` and a `parity` bitmask in which each shingle flips one bit.

    The Hamming distance between two masks is a lower bound on the size of the sets' symmetric difference.
    """

    def compute_parity_mask(hashes: np.ndarray) -> np.ndarray:
        num_bits = 64 * PARITY_WORDS
        return np.packbits(np.bincount(hashes % num_bits, minlength=num_bits) % 2).view(
            np.int64
        )

    def build_shingle_arrays(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set.view(np.int64)
            for shingle_set in compute_shingle_sets(texts, width)
        ]
        columns = [
            pa.array(values, pa.list_(pa.int64()))
            for values in (shingle_sets, map(compute_parity_mask, shingle_sets))
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "parity"])

    return make_text_udf(
        build_shingle_arrays, "shingles array<long>, parity array<long>"
    )(text)


def count_shared_shingles(text: Column, other_text: Column, width: int) -> Column:
    """Return the intersection size of two texts' full shingle sets."""

    def iter_shingle_sets(texts: pa.Array):
        return (
            shingle_set
            for chunk in iter_text_chunks(texts)
            for shingle_set in compute_shingle_sets(chunk, width)
        )

    def compute_intersection_sizes(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(iter_shingle_sets(texts), iter_shingle_sets(other_texts))
        return pa.array(
            (len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs),
            pa.int64(),
        )

    return arrow_udf(compute_intersection_sizes, "long").asNondeterministic()(
        text, other_text
    )
