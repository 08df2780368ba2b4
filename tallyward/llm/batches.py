"""NumPy views of the Arrow batches that tasks receive, and 64-bit hashes of their words."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MEGABYTE = 1 << 20
# The increment of the SplitMix64 generator, whose output function is `mix`.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and their offsets. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of `values` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All numbers that a binary column holds, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def iter_text_chunks(texts: pa.Array, size: int = MEGABYTE) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, each under `size` bytes but for its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for first, end in pairwise([*find_run_starts(starts // size), len(texts)]):
        yield texts.slice(first, end - first)
    if starts.max(initial=0) >= size:
        # Workers outlive their tasks, and would otherwise keep their peak memory while they idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that applies `compute` to cache-sized chunks of texts."""

    def on_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_text_chunks(texts)])

    on_chunks.__name__ = compute.__name__
    # The mark keeps the optimizer from running the function a second time in a pushed-down filter.
    return arrow_udf(on_chunks, result_type).asNondeterministic()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the offsets of each text's words.

    Words are the stretches between ASCII white space, with A to Z in lower case.
    """
    content, offsets = byte_view(pc.ascii_lower(texts))
    spaced = np.insert(content, offsets[1:], ord(" "))
    in_word = (spaced != ord(" ")) & ((spaced < ord("\t")) | (spaced > ord("\r")))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]

    eight_bytes_at = np.ndarray(
        len(spaced), "<u8", np.pad(spaced, (0, 8)), strides=(1,)
    )
    hashes = mix64(
        (eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    for done in range(8, _SHORT_WORD_BYTES, 8):
        longer = np.flatnonzero(lengths > done)
        more = (
            eight_bytes_at[starts[longer] + done]
            & _LOW_BYTE_MASKS[np.minimum(lengths[longer] - done, 8)]
        )
        hashes[longer] = mix64(hashes[longer] ^ more)
    for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(
            spaced[starts[word] : starts[word] + lengths[word]]
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
