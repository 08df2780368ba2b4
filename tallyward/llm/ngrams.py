"""Exact word and n-gram counts for a corpus, keyed by 64-bit hashes.

Each text is tokenised into its words followed by an end token, which also pads the context before the first word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallyward.llm.batches import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    iter_text_chunks,
    from_binary,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    to_binary,
    hash_words,
)
from tallyward.runtime.scratch import stage
from tallyward.runtime.workers import broadcast_object

END = GOLDEN_RATIO_64

_TEXT_BYTES_PER_STEP = 16 * MEGABYTE
_NGRAMS_PER_BUCKET = 1 << 18
_BUCKETS_PER_PARTITION = 8


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text within it."""
    hashed_chunks = [hash_words(chunk) for chunk in iter_text_chunks(texts)]
    tokens = np.concatenate(
        [np.insert(words, offsets[1:], END) for words, offsets in hashed_chunks]
    )
    return tokens, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in hashed_chunks])
    )


def iter_context_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hash of each token's preceding context, for context lengths 1 to `order` - 1."""
    shifted_tokens = tokens
    context = np.zeros_like(tokens)
    for _ in range(order - 1):
        shifted_tokens = np.roll(shifted_tokens, 1)
        shifted_tokens[offsets[:-1]] = END
        context = mix64(context + shifted_tokens)
        yield context


def hash_ngrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each context with its next token. 32 bits are enough to distinguish tokens within one context."""
    return mix64(mix64(~contexts) + tokens.astype(np.uint32))


def build_statistic_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Build a matrix of lookup keys with one column per token.

    The first row holds the unigram keys, followed by n-gram, context mass and escape rows for each context length.
    """
    keys = [tokens]
    for contexts in iter_context_hashes(tokens, offsets, order):
        keys += [hash_ngrams(contexts, tokens), contexts, ~contexts]
    return np.stack(keys)


@dataclass(frozen=True)
class FrequentWords:
    """In-memory exact counts of the most frequent tokens, sorted by descending count."""

    index: pd.Index
    counts: np.ndarray
    is_complete: bool

    @property
    def tokens(self) -> np.ndarray:
        return self.index.to_numpy().view(np.uint64)

    def rank(self, tokens: np.ndarray) -> np.ndarray:
        """Return the frequency rank of each token, or -1 if it is not in the index."""
        return self.index.get_indexer(tokens.view(np.int64))

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Return the count of each token, or 0 if it is not in the index."""
        ranks = self.rank(tokens)
        return (
            np.where(ranks < 0, 0, self.counts[ranks])
            if len(self.counts)
            else np.zeros(len(tokens), np.int64)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Token counts (`key`, `count`), total tokens, vocabulary size and a broadcast of the most frequent tokens."""

    counts: DataFrame
    tokens: int
    size: int
    frequent: Broadcast


def count_words(texts: DataFrame, max_frequent: int) -> Vocabulary:
    """Count the tokens in the `text` column and broadcast up to `max_frequent` of the most frequent."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_STEP):
                keys, counts = np.unique(
                    tokenize_texts(chunk)[0].view(np.int64), return_counts=True
                )
                yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = texts.mapInArrow(compute_partial_counts, "key long, count long")
    counts = stage(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))

    histogram = counts.groupBy(length(F.bin("count"))).agg(
        F.min("count"), F.count("*"), F.sum("count")
    )
    total_tokens = 0
    vocab_size = 0
    count_threshold = math.inf
    for _, bin_min_count, num_words, occurrences in sorted(
        histogram.collect(), reverse=True
    ):
        total_tokens = total_tokens + occurrences
        vocab_size = vocab_size + num_words
        count_threshold = (
            bin_min_count if vocab_size <= max_frequent else count_threshold
        )
    top_words = (
        counts.where(col("count") >= count_threshold)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequent = FrequentWords(
        pd.Index(top_words["key"].to_numpy()),
        top_words["count"].to_numpy(),
        vocab_size <= max_frequent,
    )
    return Vocabulary(
        counts, total_tokens, vocab_size, broadcast_object(texts.sparkSession, frequent)
    )


def count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Count the n-grams of 2 to `order` tokens in the `text` column.

    Returns two DataFrames. The first has the `key` and `count` of n-grams seen at least `min_count` times.
    The second has a row for each of their contexts: its `key`, `mass` (the total count of retained n-grams)
    and `escape` (the number of distinct retained n-grams plus the total count of pruned ones).

    Each task pre-aggregates its counts and packs them by bucket. N-grams are bucketed by context. To avoid
    skew, a context whose last word is frequent enough to fill a bucket is salted across several.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        _BUCKETS_PER_PARTITION * num_partitions,
        vocabulary.tokens * (order - 1) // _NGRAMS_PER_BUCKET,
    )
    frequent = vocabulary.frequent
    tokens_per_salt = vocabulary.tokens // (4 * num_buckets) + 1

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_STEP):
                tokens, offsets = tokenize_texts(chunk)
                num_salts = (
                    np.roll(frequent.value.count(tokens), 1) // tokens_per_salt + 1
                )
                salts = tokens % num_salts.view(np.uint64) * GOLDEN_RATIO_64
                for contexts in iter_context_hashes(tokens, offsets, order):
                    yield _pack_ngram_counts(
                        contexts,
                        tokens.astype(np.uint32),
                        (contexts + salts) >> np.uint64(32),
                        num_buckets,
                    )

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        return _aggregate_bucket_counts(rows, min_count)

    packed_counts = texts.mapInArrow(
        compute_partial_counts,
        "bucket long, contexts binary, words binary, counts binary",
    )
    counts = stage(
        packed_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, "key long, count long, escape long"
        )
    )
    contexts = (
        counts.where("escape > 0")
        .groupBy("key")
        .agg(F.sum("count").alias("mass"), F.sum("escape").alias("escape"))
    )
    return counts.where("escape = 0").drop("escape"), stage(contexts.where("mass > 0"))


def _pack_ngram_counts(
    contexts: np.ndarray, words: np.ndarray, bucket_hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Count a chunk's n-grams and pack them into one row per bucket, assigned by the 32-bit `bucket_hashes`."""
    sort_order = np.argsort(bucket_hashes << np.uint64(32) | words)
    contexts, words = contexts[sort_order], words[sort_order]
    run_starts = find_run_starts(contexts, words)
    counts = np.diff(run_starts, append=len(words)).astype(np.uint32)
    bucket_ids = (
        bucket_hashes[sort_order[run_starts]] * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)
    bucket_offsets = np.append(find_run_starts(bucket_ids), len(bucket_ids))
    columns = [
        to_binary(values, bucket_offsets)
        for values in (contexts[run_starts], words[run_starts], counts)
    ]
    return pa.record_batch(
        [bucket_ids[bucket_offsets[:-1]], *columns],
        ["bucket", "contexts", "words", "counts"],
    )


def _aggregate_bucket_counts(rows: pa.Table, min_count: int) -> pa.Table:
    """Return a bucket's frequent n-gram counts (with `escape` = 0) and each context's partial mass and escape."""
    contexts = from_binary(rows["contexts"], np.uint64)
    key_indices, keys = pd.factorize(
        hash_ngrams(contexts, from_binary(rows["words"], np.uint32))
    )
    counts = np.bincount(key_indices, from_binary(rows["counts"], np.uint32))
    context_by_key = np.empty(len(keys), np.uint64)
    context_by_key[key_indices] = contexts

    is_frequent = counts >= min_count
    context_indices, contexts = pd.factorize(context_by_key)
    mass = np.bincount(context_indices, counts * is_frequent)
    escape = np.bincount(context_indices, np.where(is_frequent, 1, counts))
    return pa.table(
        {
            "key": np.concatenate([keys[is_frequent], contexts]).view(np.int64),
            "count": np.concatenate([counts[is_frequent], mass]).astype(np.int64),
            "escape": np.concatenate([np.zeros(is_frequent.sum()), escape]).astype(
                np.int64
            ),
        }
    )
