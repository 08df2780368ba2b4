"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import near_duplicates, queries
from tallyward.llm.components import find_connected_components
from tallyward.llm.membership import KeySet
from tallyward.llm.minhash import (
    SimilarityConfig,
    TensoredBanding,
    compute_shingle_sets,
)
from tallyward.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyward.runtime.workers import register_pickle_by_value
from tests.llm.corpus import (
    TEXT_SCHEMA,
    split_ascii_words,
    create_texts_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

register_pickle_by_value(__name__)


class SingleBucketHasher(TensoredBanding):
    """Worst-case LSH banding that assigns every set the same bucket keys."""

    def keys(self, sets):
        return np.ones((len(sets), 2, self.half_keys), np.uint64)


def plain_shingles(text: str | None) -> set[tuple]:
    words = split_ascii_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def reference_groups(texts: dict[int, str | None], threshold: str) -> list[tuple]:
    shingles = {doc_id: plain_shingles(text) for doc_id, text in texts.items()}
    min_jaccard, component_ids = Fraction(threshold), {
        doc_id: doc_id for doc_id in texts
    }
    for left, right in combinations(
        sorted(texts, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if (
            shingles[left]
            and len(shingles[left]) >= 0.7 * len(shingles[right])
            and (overlap := len(shingles[left] & shingles[right]))
        ):
            if overlap >= min_jaccard * len(shingles[left] | shingles[right]):
                min_id, max_id = sorted([component_ids[left], component_ids[right]])
                component_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def generate_overlapping_texts() -> list[str]:
    """Generate texts sharing a passage, a cluster and a chain of borderline near-duplicates, and exact duplicates."""
    rng = random.Random(5)
    passage = generate_text(rng, 80)
    cluster_centre = generate_text(rng, 150)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 1, 1, 2, 3])))
    texts = [f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(60)]
    texts += (
        [apply_random_edits(rng, cluster_centre, rng.randint(0, 5)) for _ in range(80)]
        + chain
        + [chain[7].upper()] * 30
    )
    rng.shuffle(texts)
    return texts


def test_shingle_set_sizes_match_reference():
    rng = random.Random(2)
    fragments = [*"aAbéÉ \t\n\x0b\x0c\r\x00\x1f\xa0", "x" * 7, "y" * 31]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)),
    ]
    shingle_sets = compute_shingle_sets(pa.array(["skipped", *texts]).slice(1), 5)
    assert list(map(len, shingle_sets)) == [len(plain_shingles(text)) for text in texts]
    assert len(np.unique(np.concatenate(shingle_sets))) == len(
        set().union(*map(plain_shingles, texts))
    )


def test_lsh_collision_rate_matches_theory():
    banding = TensoredBanding()
    rng = np.random.default_rng(3)
    hashes = rng.integers(1 << 63, size=(2000, 100), dtype=np.uint64)
    collisions = banding.keys(list(hashes[:, :75])) == banding.keys(
        list(hashes[:, 25:])
    )
    assert collisions.mean() == pytest.approx(0.5**4, rel=0.1)
    assert 1 - collisions.any(axis=2).all(axis=1).mean() == pytest.approx(
        banding.miss_probability(0.5), abs=0.04
    )


def test_groups_match_brute_force(spark):
    texts = generate_overlapping_texts()
    result = find_near_duplicate_groups(create_texts_df(spark, texts))
    assert_rows_equal(
        result.drop("n_rows"), reference_groups(dict(enumerate(texts)), "0.8")
    )


def test_no_matches_are_missed_when_all_sets_share_one_bucket(spark, nothing_is_small):
    texts = ["the least member resembles no other", *generate_overlapping_texts()]
    result = find_near_duplicate_groups(
        create_texts_df(spark, texts),
        SimilarityConfig(0.85),
        SingleBucketHasher(half_keys=1),
    )
    assert_rows_equal(
        result.drop("n_rows"), reference_groups(dict(enumerate(texts)), "0.85")
    )


@pytest.mark.parametrize("has_original", [True, False])
def test_candidate_pairs_are_bounded_for_variants_just_below_threshold(
    spark, monkeypatch, has_original
):
    rng = random.Random(6)
    pair_counts = []
    original_confirm = near_duplicates._confirmed
    words = [f"w{n}" for n in range(600)]
    edit_positions = [set(rng.sample(range(5, 595, 5), 8)) for _ in range(400)]
    texts = [
        " ".join(
            f"edit{n}" if i in edit_positions[n] else word
            for i, word in enumerate(words)
        )
        for n in range(400)
    ]
    texts += [" ".join(words)] * has_original

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    result = find_near_duplicate_groups(
        create_texts_df(spark, texts), SimilarityConfig(0.85)
    )
    assert_rows_equal(
        result.drop("n_rows"), reference_groups(dict(enumerate(texts)), "0.85")
    )
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{n}" for n in range(25)]
    long_text = generate_text(random.Random(1), 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
        (7, "words two"),
    ]
    rows += [
        (8, " ".join(words[:21])),
        (9, " ".join(words[:24])),
        (10, " ".join(words[4:])),
    ]
    rows += [
        (11, long_text),
        (-12, long_text + " more"),
        (None, "two words"),
        (5, "Two words"),
    ]
    result = find_near_duplicate_groups(
        with_clashing_columns(create_df(spark, TEXT_SCHEMA, rows)),
        SimilarityConfig(0.85),
    )
    duplicate_of = {6: 5, 9: 8, 11: -12}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), 1 + (doc_id == 5))
        for doc_id in [*range(1, 12), -12]
    ]
    assert_rows_equal(result.select("doc_id", "component_id", "n_rows"), expected)
    assert find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(create_df(spark, TEXT_SCHEMA, rows))
    )
    assert_rows_equal(
        result.select("doc_id", "place"),
        [(doc_id, "extra") for doc_id in (1, 3, None, 4, 5)],
    )


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(4).sample(range(5000), 5000)
    edges_df = create_df(spark, "a BIGINT, b BIGINT", zip(nodes, nodes[1:]))
    assert_rows_equal(
        find_connected_components(edges_df), [(node, 0) for node in nodes]
    )


def test_bitmap_prefilter_preserves_join_results(spark, nothing_is_small):
    df = spark.range(3000).selectExpr("-id AS bits", "nullif(id, 14) AS key")
    key_set = KeySet(spark.range(0, 4000, 7).toDF("key"))
    assert_rows_equal(
        key_set.matching(df).select("bits", "key"),
        collect_sorted_rows(df.filter("key % 7 = 0")),
    )
    assert_rows_equal(
        key_set.others(df), collect_sorted_rows(df.filter("key IS NULL OR key % 7 > 0"))
    )
    assert key_set.bitmap.likely(df).count() < 800


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert_rows_equal(
        queries.near_duplicate_components(spark, sample_dir),
        reference_groups(texts, "0.85"),
    )
