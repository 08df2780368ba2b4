"""Look up per-token statistics in a sharded Bloom filter that is too large to broadcast.

Texts are tokenised once, into blocks that use under two bytes per token. Statistics for frequent words are
probed once and broadcast, so each block only queries the shards for its distinct n-grams and rare words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, monotonically_increasing_id, zeroifnull

from tallyward.llm.batches import MEGABYTE, iter_text_chunks, mix64
from tallyward.llm.bloom import REQUEST_SCHEMA, LogFrequencyFilter
from tallyward.llm.ngrams import FrequentWords, build_statistic_keys, tokenize_texts
from tallyward.runtime.scratch import stage

# Takes text ids, tokens, offsets and the levels of the keys from `build_statistic_keys`; returns one row per text.
ScoringFunction = Callable[
    [pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]

_TEXT_BYTES_PER_BLOCK = 4 * MEGABYTE
_UNKNOWN_LEVEL = 255


def score_by_shards(
    docs: DataFrame,
    count_filter: LogFrequencyFilter,
    frequent: Broadcast,
    order: int,
    score_fn: ScoringFunction,
    schema: str,
) -> DataFrame:
    """Apply `score_fn` to every (`id`, `text`) row. The levels match those from probing the full filter directly."""
    blocks = _build_token_blocks(docs, frequent)
    layout = count_filter.layout
    word_levels = docs.sparkSession.sparkContext.broadcast(
        _get_frequent_word_levels(count_filter, frequent)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                stats = _Figures.of(block, frequent.value, word_levels.value, order)
                yield layout.request(block["block"].as_py(), stats.open_keys)

    def score_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        block = block_row.to_struct_array()[0]
        stats = _Figures.of(block, frequent.value, word_levels.value, order)
        levels = stats.completed(layout.answered_levels(stats.open_keys, responses))
        return pa.table(
            score_fn(block["ids"].values, stats.tokens, stats.offsets, levels)
        )

    total_tokens = blocks.agg(zeroifnull(F.sum(element_at("offsets", -1)))).first()[0]
    responses = count_filter.answer(
        blocks.drop("ids").mapInArrow(build_requests, REQUEST_SCHEMA),
        expected_keys=total_tokens * (order - 1),
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


@dataclass(frozen=True)
class _Figures:
    """A block's tokens and locally resolved `levels`.

    `open_keys` holds the distinct keys that need a shard lookup, and `places` maps each unresolved level to its
    index in `open_keys`.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    levels: np.ndarray
    places: np.ndarray
    open_keys: np.ndarray

    @classmethod
    def of(
        cls,
        block: pa.StructScalar,
        frequent: FrequentWords,
        word_levels: np.ndarray,
        order: int,
    ) -> "_Figures":
        offsets = block["offsets"].values.to_numpy()
        ranks = _unpack_ranks(block["ranks"].as_buffer(), offsets[-1])
        tokens = np.empty(len(ranks), np.uint64)
        tokens[ranks >= 0] = frequent.tokens[ranks[ranks >= 0]]
        tokens[ranks < 0] = np.frombuffer(block["rare_tokens"].as_py(), np.uint64)

        keys = build_statistic_keys(tokens, offsets, order)
        levels = np.full(keys.shape, _UNKNOWN_LEVEL, np.uint8)
        levels[0], levels[2:4] = (
            word_levels[0, ranks],
            word_levels[1:, np.roll(ranks, 1)],
        )
        # An n-gram's count cannot exceed its word's count or its context's mass, so skip the lookup if either is 0.
        levels[1::3, (levels[0] == 0) | (levels[2] == 0)] = 0
        return cls(
            tokens, offsets, levels, *pd.factorize(keys[levels == _UNKNOWN_LEVEL])
        )

    def completed(self, fetched_levels: np.ndarray) -> np.ndarray:
        levels = self.levels.copy()
        levels[levels == _UNKNOWN_LEVEL] = fetched_levels[self.places]
        return levels


def _build_token_blocks(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Tokenise adjacent texts into one row per `block`, without a shuffle, and stage the rows to keep blocks stable."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_BLOCK):
                ids, row_offset = batch["id"].slice(
                    row_offset, len(texts)
                ), row_offset + len(texts)
                tokens, offsets = tokenize_texts(texts)
                ranks = frequent.value.rank(tokens)
                list_columns = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in (ids, offsets)
                ]
                binary_columns = [
                    pa.array([content])
                    for content in (_pack_ranks(ranks), tokens[ranks < 0].tobytes())
                ]
                yield pa.record_batch(
                    list_columns + binary_columns,
                    ["ids", "offsets", "ranks", "rare_tokens"],
                )

    schema = f"ids array<{dict(docs.dtypes)['id']}>, offsets array<long>, ranks binary, rare_tokens binary"
    return stage(
        docs.mapInArrow(encode_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def _get_frequent_word_levels(
    count_filter: LogFrequencyFilter, frequent: Broadcast
) -> np.ndarray:
    """Return the count, mass and escape levels of frequent words, indexed by rank. Rank -1 maps to `_UNKNOWN_LEVEL`."""
    layout = count_filter.layout

    def build_keys() -> np.ndarray:
        words = frequent.value.tokens
        return np.concatenate([words, mix64(words), ~mix64(words)])

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (layout.request(0, build_keys()) for _ in batches)

    # `max_frequent_words` bounds both the size of this single task and the data collected to the driver.
    requests = count_filter.table.sparkSession.range(1, numPartitions=1).mapInArrow(
        build_requests, REQUEST_SCHEMA
    )
    responses = count_filter.answer(
        requests, expected_keys=3 * len(frequent.value.tokens)
    ).toArrow()
    levels = layout.answered_levels(build_keys(), responses).reshape(3, -1)
    return np.pad(levels, [(0, 0), (0, 1)], constant_values=_UNKNOWN_LEVEL)


def _pack_ranks(ranks: np.ndarray) -> bytes:
    """Split ranks into byte planes and compress with zstd. Most ranks are small, so the planes compress well."""
    return pa.compress(
        ranks.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_ranks(compressed: pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint8
    ).reshape(4, count)
    return byte_planes.T.copy().view("<i4").ravel()
