"""Test raking (iterative proportional fitting) against a reference, and sampled token shares against targets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallyward.llm import mixing, queries
from tallyward.llm.columns import word_count
from tallyward.llm.mixing import (
    InfeasibleTargetsError,
    fit_sampling_rates,
    sample_mixture,
    compute_temperature_weights,
)
from tallyward.llm.topics import classify_topic
from tests.llm.corpus import create_texts_df, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_sorted_rows,
)

TOKEN_COUNT_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 3, None: 2},
    "topic": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' ELSE 'code' END AS source",
        "CASE WHEN pmod(hash(id), 10) < IF(id % 10 < 6, 8, 4) THEN 'en' WHEN id % 3 = 0 THEN 'fr' END AS lang",
        "int(pmod(hash(id, 1), 10) < 3 + id % 10 / 3) AS topic",
        "10 + pmod(hash(id, 2), 90) AS n_tokens",
    )


def compute_token_shares(pdf, dimension: str, weight_col: str) -> dict:
    weighted_tokens = (pdf.n_tokens * pdf[weight_col]).groupby(pdf[dimension]).sum()
    return (weighted_tokens / (pdf.n_tokens * pdf[weight_col]).sum()).to_dict()


def test_rates_match_reference_iterative_proportional_fitting(corpus):
    pdf = sample_mixture(
        corpus,
        fit_sampling_rates(
            corpus, TARGETS, budget=1.5, max_repeats=100, tolerance=1e-9
        ),
    ).toPandas()
    target_shares = [
        pdf.source.map({"web": 0.5, "books": 0.25, "code": 0.25}),
        np.where(pdf.lang == "en", 0.6, 0.4),
        0.5,
    ]
    weights = pdf.n_tokens.astype(float)
    for group_keys, target_share in [
        *zip([pdf.source, pdf.lang == "en", pdf.topic], target_shares)
    ] * 30:
        weights *= (
            target_share
            * 1.5
            * pdf.n_tokens.sum()
            / weights.groupby(group_keys).transform("sum")
        )
    assert pdf.rate.to_numpy() == pytest.approx(
        (weights / pdf.n_tokens).to_numpy(), rel=1e-6
    )
    assert ((pdf.copies - pdf.rate).abs() < 1).all() and pdf.copies.max() > 1


def test_sampling_without_replacement_meets_all_targets(corpus, nothing_is_small):
    mixture = fit_sampling_rates(
        corpus, TARGETS | {"topic": {"0": 3, "1": 2}}, budget=0.76
    )
    sampled_df = sample_mixture(corpus, mixture)
    pdf = sampled_df.toPandas()
    assert pdf.rate.max() == 1 and mixture.gap <= 1e-4
    assert (pdf.n_tokens * pdf.copies).sum() / pdf.n_tokens.sum() == pytest.approx(
        0.76, abs=0.01
    )
    assert compute_token_shares(pdf, "source", "copies") == pytest.approx(
        {"web": 0.5, "books": 0.25, "code": 0.25}, abs=0.01
    )
    assert compute_token_shares(pdf, "lang", "copies")["en"] == pytest.approx(
        0.6, abs=0.01
    )
    assert compute_token_shares(pdf, "topic", "copies")[0] == pytest.approx(
        0.6, abs=0.01
    )
    assert collect_sorted_rows(
        sample_mixture(corpus.repartition(3), mixture), "doc_id", "copies"
    ) == collect_sorted_rows(sampled_df, "doc_id", "copies")
    assert not re.search("Python|Arrow|Pandas", physical_plan(sampled_df))


def test_warns_on_infeasible_targets(spark):
    docs_df = create_df(
        spark, TOKEN_COUNT_SCHEMA, [(1, "web", "en", 90), (2, "books", "fr", 10)]
    )
    with pytest.warns(InfeasibleTargetsError):
        mixture = fit_sampling_rates(docs_df, {"source": {"web": 1, "books": 1}})
    assert mixture.gap == pytest.approx(0.3)
    assert_rows_equal(
        sample_mixture(docs_df, mixture).select("doc_id", "rate"),
        [(1, 25 / 90), (2, 1.0)],
    )


def test_computes_temperature_weight_per_distinct_value(spark):
    rows = [
        (1, "web", None, 60),
        (2, "web", None, 40),
        (3, "b", None, 9),
        (4, "a", None, 9),
        (5, None, None, 7),
    ]
    expected = [("web", 10.0), ("a", 3.0), ("b", 3.0), (None, 7**0.5)]
    assert_rows_equal(
        compute_temperature_weights(
            create_df(spark, TOKEN_COUNT_SCHEMA, rows), "source", 0.5
        ),
        expected,
    )
    assert dict(
        compute_temperature_weights(
            create_df(spark, TOKEN_COUNT_SCHEMA, rows[:1]), "source", 1
        ).collect()
    ) == {"web": 60}
    assert compute_temperature_weights(
        create_df(spark, TOKEN_COUNT_SCHEMA, []), "source", 0.5
    ).isEmpty()


def test_rebalances_long_tail_of_sources(spark):
    docs_df = spark.range(0, 10_000, 1, 2).selectExpr(
        "id AS doc_id",
        "string(nullif(id, 1)) AS source",
        "'en' AS lang",
        "'general' AS topic",
    )
    docs_df = docs_df.withColumn("n_tokens", expr("IF(doc_id = 0, 49995, 10)"))
    rates = dict(
        collect_sorted_rows(queries.sample_balanced_mixture(docs_df), "doc_id", "rate")
    )
    hot_source_share = 49_995**0.5 / (49_995**0.5 + 9_999 * 10**0.5)
    assert rates.pop(0) == pytest.approx(0.6 * hot_source_share * 3)
    assert list(rates.values()) == pytest.approx(
        [0.6 * (1 - hot_source_share) * 1.5] * 9_999
    )


def test_distributed_fit_matches_single_task_fit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 1)
    docs_df = create_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        [
            (1, "web", "en", 60),
            (2, "web", None, 30),
            (3, None, "en", 20),
            (4, None, None, 10),
        ],
    )
    targets = {"source": {"web": 1, None: 1}, "lang": {"en": 1, None: 1}}
    for cells_per_task in (100, 2):
        monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
        result = sample_mixture(
            docs_df, fit_sampling_rates(docs_df, targets, budget=0.2)
        )
        assert_rows_equal(
            result.select("doc_id", "rate"), [(1, 0.1), (2, 0.2), (3, 0.3), (4, 0.6)]
        )


def test_redistributes_weight_above_max_boost(spark):
    docs_df = create_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(1, "web", None, 70), (2, "books", None, 29), (3, "rare", None, 1)],
    )
    weights = dict(
        compute_temperature_weights(docs_df, "source", 0, max_boost=2).collect()
    )
    assert weights == pytest.approx({"web": 1.47, "books": 1.47, "rare": 0.06})


def test_assigns_rates_to_edge_case_rows(spark):
    rows = [
        (1, "web", "en", 30),
        (1, "web", "en", 30),
        (None, None, "en", 40),
        (3, "web", "en", None),
    ]
    rows += [(4, "web", "en", 0), (5, "web", None, 100)]
    docs_df = with_clashing_columns(create_df(spark, TOKEN_COUNT_SCHEMA, rows))
    targets = {"source": {"web": 1, "absent": 5, None: 1}, "lang": {"en": 1}}
    result = sample_mixture(docs_df, fit_sampling_rates(docs_df, targets, budget=0.3))
    assert_rows_equal(
        result.select("doc_id", "rate"),
        [(1, 0.5), (1, 0.5), (None, 0.75), (3, 0.0), (4, 0.0), (5, 0.0)],
    )
    assert_rows_equal(result.select("cell", "row").distinct(), [("extra", "extra")])
    assert sample_mixture(
        docs_df.limit(0), fit_sampling_rates(docs_df.limit(0), targets)
    ).isEmpty()


def test_topic_and_word_count_use_full_text(spark):
    texts = [
        None,
        "",
        "A Clinic phone for PATIENTS",
        "mail the license",
        "ka " * 500_000 + "software",
    ]
    result = create_texts_df(spark, texts).select(
        "doc_id", classify_topic(col("text")), word_count(col("text"))
    )
    assert_rows_equal(
        result,
        [
            (0, "general", 0),
            (1, "general", 0),
            (2, "health", 5),
            (3, "legal", 3),
            (4, "computing", 500_001),
        ],
    )


def test_query_rebalances_sample_data(spark, sample_dir):
    pdf = queries.balanced_mixture(spark, sample_dir).toPandas()
    assert len(pdf) == queries.read_table(spark, sample_dir, "documents").count()
    for dimension, exponent in queries.MIXING_EXPONENTS.items():
        original_shares = pdf.groupby(dimension).n_tokens.sum() / pdf.n_tokens.sum()
        weights = original_shares**exponent
        max_shares = queries.MIXING_MAX_BOOST * original_shares
        for _ in range(100):
            weights /= weights.clip(upper=max_shares).sum()
        assert compute_token_shares(pdf, dimension, "rate") == pytest.approx(
            weights.clip(upper=max_shares).to_dict(), abs=1e-3
        )
