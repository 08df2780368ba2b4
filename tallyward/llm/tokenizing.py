"""Batched byte-level BPE encoding, with a word cache to avoid re-encoding repeated words."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyward.llm.batches import (
    MEGABYTE,
    byte_view,
    lengths_to_offsets,
    find_run_starts,
    to_binary,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_CALL = 2048
# Each worker caches the first words it sees, up to this size. These include all the common words.
_MAX_CACHE_BYTES = 6 * MEGABYTE


class BatchEncoder:
    """Encode texts to the same token ids as the `tokenizers` file at `path` with `add_special_tokens=False`.

    `path` defaults to `DEFAULT_VOCABULARY` in the directory set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str | None = None):
        self.tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if not _is_plain_byte_level(json.loads(self.tokenizer.to_str())):
            raise ValueError(
                "Only byte-level tokenizers that leave the text unchanged are supported."
            )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it. Null texts produce no ids."""
        content, offsets = byte_view(texts)
        split_offsets = _find_safe_split_offsets(content, offsets)
        words = to_binary(content, split_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        new_words = words.filter(cache_indices < 0)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        cache_indices = np.where(
            cache_indices < 0,
            len(self._words) + np.cumsum(cache_indices < 0) - 1,
            cache_indices,
        )
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Adjacent words that BPE cannot merge are batched into one tokenizer call."""
        content, offsets = byte_view(words)
        is_chunk_start = ~_is_space_after_word(content, offsets[:-1])
        is_chunk_start[find_run_starts(offsets[:-1] // _BYTES_PER_CALL)] = True
        raw = content.tobytes()
        chunks = (
            raw[start:end].decode()
            for start, end in pairwise(
                [*offsets[:-1][is_chunk_start].tolist(), len(raw)]
            )
        )
        encodings = (
            self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        and all(token["content"].isascii() for token in config["added_tokens"])
    )


def _find_safe_split_offsets(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that are guaranteed token boundaries."""
    space_offsets = np.flatnonzero(content == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[space_offsets[_is_space_after_word(content, space_offsets)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_after_word(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is a space preceded by a visible ASCII character or one in U+00C0 to U+07FF."""
    prev_byte = content.take(positions - 1, mode="clip")
    lead_byte = content.take(positions - 2, mode="clip")
    return (content[positions] == ord(" ")) & (
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )
