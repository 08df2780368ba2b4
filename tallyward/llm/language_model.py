"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

The model uses Witten-Bell interpolation, down to unigrams with additive smoothing:

    P(w | h) = (count(h w) + escape(h) P(w | shorter h)) / (mass(h) + escape(h))

Each statistic is read from the filter by repeated membership probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from tallyward.llm.batches import MEGABYTE, iter_text_chunks, lengths_to_offsets
from tallyward.llm.bloom import BloomFilterLayout, LogFrequencyFilter
from tallyward.llm.ngrams import (
    Vocabulary,
    count_ngrams,
    count_words,
    build_statistic_keys,
    tokenize_texts,
)
from tallyward.llm.sharded_probes import ScoringFunction, score_by_shards
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

PSEUDO_COUNT = 0.1

_SCORE_SCHEMA = "n_tokens long, score double, n_frequent long, frequent_gain double, other_tokens array<long>"


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram model with quantised counts in a Bloom filter and an exact vocabulary for the unigram baseline."""

    order: int
    min_count: int
    counts: LogFrequencyFilter
    vocabulary: Vocabulary


def train_language_model(
    docs_df: DataFrame,
    order: int = 2,
    min_count: int = 2,
    base: float = 1.5,
    bits_per_entry: int = 16,
    max_frequent_words: int = 1 << 21,
    text_column: str = "text",
) -> BloomLanguageModel:
    """Count all words and n-grams in the corpus, and quantise the counts to powers of `base`.

    Every word is stored. An n-gram seen fewer than `min_count` times is pruned and contributes to its context's
    escape count instead. The filter is sized to its contents, so its false positive rate is corpus-independent.
    `max_frequent_words` limits the broadcast size and does not affect results.

    Null or empty text counts as one end-of-text token. Rows are not deduplicated, and other columns are ignored.
    """
    if order < 2 or min_count < 1:
        raise ValueError("order must be at least 2, and min_count at least 1.")
    texts_df = docs_df.select(col(text_column).alias("text"))
    vocabulary = count_words(texts_df, max_frequent_words)
    ngrams_df, contexts_df = count_ngrams(texts_df, vocabulary, order, min_count)
    entries_df = (
        vocabulary.counts.union(ngrams_df.select("key", col("count") - (min_count - 1)))
        .union(contexts_df.select("key", "mass"))
        .union(contexts_df.select(bitwise_not("key"), "escape"))
    )
    return BloomLanguageModel(
        order,
        min_count,
        LogFrequencyFilter.build(entries_df, base, bits_per_entry),
        vocabulary,
    )


def score_texts(
    docs_df: DataFrame,
    model: BloomLanguageModel,
    max_broadcast_bytes: int = 256 * MEGABYTE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, `n_tokens` and `score`, the log10 probability of its full text under the model.

    For comparison, `base_score` is the log10 probability under exact unigram counts, and `n_known` is the number
    of tokens seen in training. Filters up to `max_broadcast_bytes` are broadcast. For larger filters, the keys
    are shuffled to their shards instead, with identical results.

    Every row is scored, including duplicates and rows with a null ID. Null or empty text counts as one end-of-text
    token. Other columns are ignored. Empty input gives an empty result, and a model trained on no data scores 0.
    """
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    vocabulary = model.vocabulary
    layout = model.counts.layout
    unigram_total = vocabulary.tokens + PSEUDO_COUNT * (vocabulary.size + 1)
    score_fn = _Scorer(
        model.min_count, layout, unigram_total, vocabulary.frequent
    ).score
    schema = f"id {texts_df.dtypes[0][1]}, {_SCORE_SCHEMA}"
    if layout.size_in_bytes <= max_broadcast_bytes:
        scored_df = _score_by_broadcast(texts_df, model, score_fn, schema)
    else:
        scored_df = score_by_shards(
            texts_df, model.counts, vocabulary.frequent, model.order, score_fn, schema
        )
    scored_df = stage(scored_df.withColumn("row", monotonically_increasing_id()))

    rare_df = skew_aware_join(
        scored_df.select("row", explode("other_tokens").alias("key")),
        vocabulary.counts,
        ["key"],
        "inner",
    )
    gain = log10(col("count") / PSEUDO_COUNT + 1).cast("decimal(18, 15)")
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(gain).cast("double").alias("rare_gain")
    )
    all_oov_score = col("n_tokens") * log10(lit(PSEUDO_COUNT / unigram_total))
    return scored_df.join(rare_df, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        (all_oov_score + col("frequent_gain") + zeroifnull("rare_gain")).alias(
            "base_score"
        ),
        "score",
    )


@dataclass(frozen=True)
class _Scorer:
    """The model state that executors need to score texts, excluding the filter's bit array."""

    min_count: int
    layout: BloomFilterLayout
    unigram_total: float
    frequent: Broadcast

    def score(
        self, ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray, levels: np.ndarray
    ) -> pa.RecordBatch:
        count, *ngram_stats = self.layout.counts(levels)
        probability = np.minimum((count + PSEUDO_COUNT) / self.unigram_total, 1)
        for stored_count, mass, escape in zip(
            ngram_stats[::3], ngram_stats[1::3], ngram_stats[2::3]
        ):
            # An n-gram cannot be more frequent than its suffix or context, which rules out most false positives.
            count = np.minimum(
                np.where(stored_count > 0, stored_count + self.min_count - 1, 0),
                np.minimum(count, mass),
            )
            escape = np.maximum(escape, 1)
            probability = (count + escape * probability) / (mass + escape)

        exact_counts = self.frequent.value.count(tokens)
        needs_lookup = (exact_counts == 0) & (not self.frequent.value.is_complete)
        score, num_frequent, gain, num_other = (
            np.add.reduceat(values, offsets[:-1])
            for values in (
                np.log10(probability),
                exact_counts > 0,
                np.log10(exact_counts / PSEUDO_COUNT + 1),
                needs_lookup,
            )
        )
        other_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(num_other).astype(np.int32),
            tokens[needs_lookup].view(np.int64),
        )
        column_names = [
            "id",
            "n_tokens",
            "score",
            "n_frequent",
            "frequent_gain",
            "other_tokens",
        ]
        return pa.record_batch(
            [ids, np.diff(offsets), score, num_frequent, gain, other_tokens],
            column_names,
        )


def _score_by_broadcast(
    df: DataFrame, model: BloomLanguageModel, score_fn: ScoringFunction, schema: str
) -> DataFrame:
    broadcast_filter = df.sparkSession.sparkContext.broadcast(model.counts.words())
    layout, order = model.counts.layout, model.order

    def lookup_levels(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        key_indices, unique_keys = pd.factorize(
            build_statistic_keys(tokens, offsets, order).ravel()
        )
        return layout.levels(broadcast_filter.value, unique_keys)[key_indices].reshape(
            -1, len(tokens)
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids = batch["id"].slice(row_offset, len(texts))
                row_offset = row_offset + len(texts)
                tokens, offsets = tokenize_texts(texts)
                yield score_fn(ids, tokens, offsets, lookup_levels(tokens, offsets))

    return df.mapInArrow(score_batches, schema)
