"""Build training sequences that need no padding or cross-document attention.

Each document is split into pieces following the binary decomposition of its token count, and pieces of equal
length form a bucket. Each batch is sampled from one bucket. See Pouransari et al., "Dataset Decomposition: Faster
LLM Training with Variable Sequence Length Curriculum" (2024).
"""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyward.llm.batches import (
    MEGABYTE,
    iter_text_chunks,
    lengths_to_offsets,
    to_binary,
)
from tallyward.llm.columns import get_unused_column_name
from tallyward.llm.tokenizing import BatchEncoder
from tallyward.operators.skew import source_bytes
from tallyward.runtime.scratch import stage
from tallyward.runtime.workers import broadcast_object

MAX_SHARDS_PER_BUCKET = 100_000

_TEXT_BYTES_PER_STEP = 4 * MEGABYTE
_STORED_BYTES_PER_SHARD = 64 * MEGABYTE
_MIN_SHARDS_PER_BUCKET = 1024


def decompose_documents(
    docs: DataFrame,
    max_length: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_id` and split it into pieces of power-of-two length, longest first.

    Returns the id, `start`, `length`, `doc_tokens` and `token_ids` (little-endian uint32) of each piece,
    without a shuffle. A long text produces as many `max_length` pieces as needed, and a null or empty text
    produces a single piece containing `end_id`. All rows are processed, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces no pieces.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    encoder = broadcast_object(docs.sparkSession, BatchEncoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_STEP):
                ids, offsets = encoder.value.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                doc_lengths = np.diff(offsets) + 1
                doc_indices, lengths = _split_into_powers_of_two(
                    doc_lengths, max_length
                )
                piece_offsets = lengths_to_offsets(lengths)
                starts = (
                    piece_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices]
                )
                columns = [
                    batch["id"].take(row_offset + doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    to_binary(ids, piece_offsets),
                ]
                yield pa.record_batch(
                    columns, ["id", "start", "length", "doc_tokens", "token_ids"]
                )
                row_offset += len(texts)

    input_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    schema = f"id {input_df.dtypes[0][1]}, start long, length long, doc_tokens long, token_ids binary"
    return input_df.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_column
    )


def bucket_pieces(
    pieces: DataFrame,
    batch_tokens: int = 1 << 16,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Treat each piece as one training sequence and add its `bucket`, `sequence_id` and `batch`.

    The bucket is log2 of the length. Sequence ids are contiguous from 0, ordered by bucket and then by a
    deterministic hash of `seed` and the piece's id and start; pieces with the same id and start get
    consecutive sequence ids. Batches are numbered from 0 within each bucket, and all but the last hold
    `batch_tokens` tokens. Other columns are preserved unless an output column has the same name.
    """
    pieces = stage(pieces)
    target_shards = math.ceil(source_bytes(pieces) / _STORED_BYTES_PER_SHARD)
    num_shards = min(max(target_shards, _MIN_SHARDS_PER_BUCKET), MAX_SHARDS_PER_BUCKET)
    sort_hash = shiftrightunsigned(xxhash64(id_column, "start", lit(seed)), 32)
    sharded_df = pieces.select(
        struct("*").alias("piece"),
        bit_count(col("length") - 1).alias("bucket"),
        sort_hash.alias("draw"),
        shiftright(sort_hash * num_shards, 32).alias("shard"),
    )

    # There is one row per bucket and shard, so MAX_SHARDS_PER_BUCKET bounds the window and broadcast sizes.
    cumulative_window = Window.orderBy("bucket", "shard").rowsBetween(
        Window.unboundedPreceding, 0
    )
    shard_offsets = (
        sharded_df.groupBy("bucket", "shard")
        .count()
        .withColumn(
            "before_in_all", F.sum("count").over(cumulative_window) - col("count")
        )
        .withColumn(
            "before_in_bucket",
            F.sum("count").over(cumulative_window.partitionBy("bucket")) - col("count"),
        )
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "draw", col("piece")[id_column], "piece.start"
    )
    ranked_df = sharded_df.withColumn("place", row_number().over(shard_window) - 1)
    sequences_per_batch = greatest(expr(f"{batch_tokens} DIV piece.length"), lit(1))
    assignment = struct(
        "bucket",
        (col("before_in_all") + col("place")).alias("sequence_id"),
        floor((col("before_in_bucket") + col("place")) / sequences_per_batch).alias(
            "batch"
        ),
    )
    temp_column = get_unused_column_name(pieces, "numbers")
    assigned_df = ranked_df.join(broadcast(shard_offsets), ["bucket", "shard"]).select(
        "piece.*", assignment.alias(temp_column)
    )
    return assigned_df.withColumns(
        {field: col(temp_column)[field] for field in ("bucket", "sequence_id", "batch")}
    ).drop(temp_column)


def _split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in document order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())
