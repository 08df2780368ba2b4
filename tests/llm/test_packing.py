"""Tests for sequence packing. Chunks must reproduce the exact token IDs of each full text."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import queries
from tallyward.llm.packing import bucket_pieces, decompose_documents
from tallyward.llm.tokenizing import BatchEncoder
from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_texts_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder()


def reference_token_ids(encoder: BatchEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_distinct_words_matches_encoding_full_texts(encoder):
    rng = random.Random(1)
    fragments = [
        *"     \n\t\r\x00\x1c\x7f\x85\xa0\u2029\u3000aZ7'.éÿж中😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "\n\n",
    ]
    for num_texts in (0, 4000, 4000, 4000):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 30)))
                for _ in range(num_texts)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
            reference_token_ids(encoder, text) for text in texts
        ]


def test_decomposes_documents_into_power_of_two_chunks(spark, encoder):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text(rng, 150_000),
        *(generate_text(rng, n, "ee") for n in range(40)),
    ]
    chunks_by_doc = defaultdict(list)
    for chunk in (
        decompose_documents(create_texts_df(spark, texts), max_length=64)
        .orderBy("start")
        .collect()
    ):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in enumerate(texts):
        token_ids, chunks = [*reference_token_ids(encoder, text), 0], chunks_by_doc[
            doc_id
        ]
        lengths = [64] * (len(token_ids) // 64) + [
            length for length in (32, 16, 8, 4, 2, 1) if len(token_ids) & length
        ]
        assert [(chunk.length, chunk.doc_tokens) for chunk in chunks] == [
            (length, len(token_ids)) for length in lengths
        ]
        assert [chunk.start for chunk in chunks] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert all(
            np.frombuffer(c.token_ids, "<u4").tolist()
            == token_ids[c.start : c.start + c.length]
            for c in chunks
        )


def test_sequence_ids_are_contiguous_and_batches_are_full(spark):
    chunks_df = spark.range(5000).selectExpr(
        "id DIV 3 AS doc_id", "id % 3 AS start", "shiftleft(1L, int(id % 5)) AS length"
    )
    result = bucket_pieces(chunks_df, batch_tokens=256)
    pdf = result.toPandas().sort_values("sequence_id")
    assert pdf.sequence_id.tolist() == list(range(5000))
    assert pdf.bucket.is_monotonic_increasing and (2**pdf.bucket == pdf.length).all()
    for _, bucket in pdf.groupby("bucket"):
        assert (
            set(bucket.groupby("batch").length.sum().iloc[:-1]) == {256}
            and not bucket.doc_id.is_monotonic_increasing
        )
    assert collect_sorted_rows(
        bucket_pieces(chunks_df.repartition(5), batch_tokens=256)
    ) == collect_sorted_rows(result)


def test_packs_all_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        create_df(spark, TEXT_SCHEMA, [(None, None), (1, "a"), (1, "a")])
    )
    result = bucket_pieces(with_clashing_columns(decompose_documents(docs_df)))
    expected = [(None, 1, 0, "extra"), (1, 2, 1, "extra"), (1, 2, 2, "extra")]
    assert_rows_equal(
        result.select("doc_id", "length", "sequence_id", "shard"), expected
    )
    assert bucket_pieces(decompose_documents(create_texts_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(docs_df, max_length=1000)


def test_query_covers_every_token_in_sample_data_exactly_once(
    spark, sample_dir, encoder
):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*reference_token_ids(encoder, text), 0], "<u4")
        for doc_id, text in texts
    }
    tokens_covered = dict.fromkeys(token_ids, 0)
    for chunk in queries.packed_sequences(spark, sample_dir).orderBy("start").collect():
        assert (
            chunk.start == tokens_covered[chunk.doc_id]
            and chunk.length <= 1024
            and chunk.offset == 0
        )
        tokens_covered[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : tokens_covered[chunk.doc_id]]
        )
    assert tokens_covered == {doc_id: len(token_ids[doc_id]) for doc_id in token_ids}
