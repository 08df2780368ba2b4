"""Queries that run the corpus operators with production settings on the full tables in a data directory.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `embeddings` has `vec_id` and `embedding`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallyward.llm.columns import word_count
from tallyward.llm.identifiers import DIRECT_IDENTIFIERS
from tallyward.llm.language_id import identify_languages, train_language_classifier
from tallyward.llm.language_model import score_texts, train_language_model
from tallyward.llm.minhash import SimilarityConfig
from tallyward.llm.mixing import (
    fit_sampling_rates,
    sample_mixture,
    compute_temperature_weights,
)
from tallyward.llm.multi_index import build_multi_index, find_nearest_neighbours
from tallyward.llm.near_duplicates import find_near_duplicate_groups
from tallyward.llm.packing import bucket_pieces, decompose_documents
from tallyward.llm.sanitization import sanitize
from tallyward.llm.topics import classify_topic
from tallyward.llm.va_file import build_approximation_file, find_exact_top_k
from tallyward.llm.vectors import is_finite
from tallyward.runtime.scratch import stage

# A value's target share is proportional to its token count raised to this power, so sources are rebalanced most.
MIXING_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIXING_BUDGET = 0.6
# Combined with MIXING_BUDGET, this caps each value's target at 90% of its tokens.
MIXING_MAX_BOOST = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's identifiers and the terms that disclose them, with counts and digests for auditing."""
    kinds = [identifier.kind for identifier in DIRECT_IDENTIFIERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_term"),
        when(size("spans") > 0, col("sanitized_text")).alias("changed_text"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles overlap by 85% or more, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    ).drop("n_rows")


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 60% of the tokens to rebalance sources, languages and topics, flagging whether each document is kept."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return sample_balanced_mixture(stage(with_topic_and_tokens(docs).drop("text")))


def with_topic_and_tokens(docs: DataFrame) -> DataFrame:
    """Add a keyword-based `topic` and the word count as `n_tokens`."""
    return docs.withColumns(
        {"topic": classify_topic(col("text")), "n_tokens": word_count(col("text"))}
    )


def sample_balanced_mixture(docs: DataFrame) -> DataFrame:
    """Add the calibrated sampling `rate` and a `kept` flag to the output of `with_topic_and_tokens`."""
    totals = stage(
        docs.groupBy(*MIXING_EXPONENTS).agg(F.sum("n_tokens").alias("n_tokens"))
    )
    targets = {
        name: compute_temperature_weights(totals, name, exponent, MIXING_MAX_BOOST)
        for name, exponent in MIXING_EXPONENTS.items()
    }
    sampled_df = sample_mixture(
        docs, fit_sampling_rates(totals, targets, MIXING_BUDGET)
    )
    return sampled_df.withColumn("kept", col("copies") > 0).drop("copies")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Bloom filter model of all words and bigrams in a 90% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_language_model(docs.filter(~held_out), min_count=1)
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into pieces of at most 1,024 tokens, each with a checksum of its token ids."""
    pieces = decompose_documents(
        read_table(spark, data_dir, "documents"), max_length=1024
    )
    pieces = pieces.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    offset = lit(0).cast("long").alias("offset")
    return bucket_pieces(pieces).select(
        *pieces.columns, "sequence_id", offset, "bucket", "batch"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained with 25% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "familiarity",
        "rejected",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 inner products for every 100th embedding, using fixed-point arithmetic."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    fixed_point = transform(
        "embedding", lambda component: floor(component.cast("double") * 1024)
    )
    vectors = vectors.select("vec_id", fixed_point.alias("embedding"))
    return find_exact_top_k(
        build_approximation_file(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours by cosine similarity for every 50th embedding, with about 98% recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_multi_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
