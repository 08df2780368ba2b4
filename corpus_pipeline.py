"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
return the `documents` schema and drop any other input columns. Handling of nulls, empty texts and duplicate
rows is documented per stage; every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, nullif, size, when

from tallyward.llm.identifiers import DIRECT_IDENTIFIERS, CONSECUTIVE_NUMBER_IDENTIFIERS
from tallyward.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_classifier,
)
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.packing import bucket_pieces, decompose_documents
from tallyward.llm.queries import (
    sample_balanced_mixture,
    read_table,
    with_topic_and_tokens,
)
from tallyward.llm.sanitization import DisclosurePolicy, sanitize
from tallyward.runtime.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus labels, including null and empty texts.

    Missing labels are filled with the predicted language.
    """
    predictions = identify_languages(
        docs.select(DOCUMENT_COLUMNS), train_language_classifier(docs)
    )
    labelled = predictions.withColumn(
        "lang", coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    )
    return labelled.filter("NOT rejected").select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping one row with the lowest ID per group. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and terms that disclose them, and update `n_chars` for changed texts. No rows are dropped."""
    n_chars = when(size("spans") > 0, length("sanitized_text")).otherwise(
        col("n_chars")
    )
    sanitized = sanitize(
        docs.select(DOCUMENT_COLUMNS),
        DisclosurePolicy(DIRECT_IDENTIFIERS + CONSECUTIVE_NUMBER_IDENTIFIERS),
    )
    return sanitized.withColumns(
        {"text": col("sanitized_text"), "n_chars": n_chars}
    ).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance sources, languages and topics. Null is its own category; texts with no words are dropped."""
    sampled = sample_balanced_mixture(
        with_topic_and_tokens(docs.select(DOCUMENT_COLUMNS))
    )
    return sampled.filter("kept").select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token ID sequences of power-of-two lengths, numbered and batched by length."""
    extra_columns = {"offset": lit(0).cast("long"), "ids_crc32": crc32("token_ids")}
    return bucket_pieces(decompose_documents(docs, max_length=1024)).withColumns(
        extra_columns
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
