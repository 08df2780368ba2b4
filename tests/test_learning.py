"""Test model quality on holdout data and check for data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyward.definitions import load_sql_definition
from tallyward.learning import followup, lateness, seasonal, segments
from tallyward.operators.series import compute_district_totals
from tallyward.plans import predictions
from tallyward.plans.trends import build_monthly_series
from tallyward.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    element,
    entry,
    collect_sorted_rows,
)


def relative_error(pdf: pd.DataFrame, column: str) -> float:
    labeled = pdf.dropna(subset="actual")
    return (
        (
            (labeled[column] - labeled.actual).abs()
            / (labeled[column].abs() + labeled.actual.abs())
        )
        .fillna(0)
        .mean()
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 50
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    pdf = predictions.forecast_district_volumes(spark, sample_dir).toPandas()
    assert pdf.actual.count() >= 500
    assert relative_error(pdf, "forecast") <= 0.8 * relative_error(pdf, "baseline")


def test_forecast_does_not_leak_holdout_months(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    cutoff = date(2024, 9, 1)
    totals_df = compute_district_totals(build_monthly_series(tables), tables.units)
    train_df = totals_df.where(col("period_start") < cutoff)
    assert_rows_equal(
        seasonal.forecast_totals(totals_df, cutoff).drop("actual"),
        collect_sorted_rows(seasonal.forecast_totals(train_df, cutoff).drop("actual")),
    )


def test_imputation_outperforms_series_mean_baseline(spark, sample_dir):
    pdf = predictions.impute_missing_values(spark, sample_dir).toPandas()
    assert pdf.actual.count() >= 1000
    assert relative_error(pdf, "estimate") <= 0.88 * relative_error(pdf, "baseline")


def test_imputation_does_not_leak_holdout_values(spark, messy_dir):
    series_df = build_monthly_series(Tables(spark, messy_dir))
    is_holdout = F.month("period_start") == 5
    perturbed_df = series_df.withColumn(
        "month_value", when(is_holdout, 1e6).otherwise(col("month_value"))
    )
    assert_rows_equal(
        seasonal.impute_values(perturbed_df, is_holdout).drop("actual"),
        collect_sorted_rows(
            seasonal.impute_values(series_df, is_holdout).drop("actual")
        ),
    )


def test_all_zero_series_is_imputed_as_zero(make_tables):
    tables = make_tables(
        [entry("0", f"2024{month:02d}") for month in (1, 2, 3, 5, 6, 7)]
    )
    assert_rows_equal(
        seasonal.impute_values(build_monthly_series(tables)),
        [("f1", "visits", date(2024, 4, 1), 0.0, 0.0, None)],
    )


def test_lateness_model_meets_auc_threshold(spark, sample_dir):
    pdf = predictions.predict_late_reports(spark, sample_dir).toPandas()
    assert area_under_roc(pdf.was_late, pdf.late_probability) >= 0.75


def test_every_report_gets_a_late_probability(spark, messy_dir):
    result = predictions.predict_late_reports(spark, messy_dir)
    assert_matches_sql(
        result.drop("late_probability"),
        load_sql_definition("late_report_outcomes"),
        messy_dir,
    )
    assert result.toPandas().late_probability.between(0, 1).all()


def test_late_probability_does_not_leak_current_or_future_months(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    delayed_timestamp = expr("IF(period_code >= '202406', '2030-01-01', last_updated)")

    def get_june_scores(entries_df) -> dict[str, float]:
        scores_df = lateness.predict_late_reports(
            entries_df, tables.units, date(2024, 1, 1)
        )
        return dict(
            collect_sorted_rows(
                scores_df.where("period_start = '2024-06-01'"),
                "unit_uid",
                "late_probability",
            )
        )

    original = get_june_scores(tables.entries)
    perturbed = get_june_scores(
        tables.entries.withColumn("last_updated", delayed_timestamp)
    )
    assert original and original == pytest.approx(
        {uid: perturbed[uid] for uid in original}
    )


def test_lateness_can_be_scored_without_training_data(spark, make_tables):
    result = predictions.predict_late_reports(spark, make_tables([entry()]).folder)
    assert_rows_equal(result, [("f1", date(2024, 1, 1), False, 0.1)])


def test_followup_model_meets_auc_threshold(spark, sample_dir):
    pdf = (
        predictions.predict_followup(spark, sample_dir)
        .toPandas()
        .dropna(subset="followup")
    )
    assert area_under_roc(pdf.followup.astype(bool), pdf.followup_score) >= 0.8


def test_every_new_entry_gets_a_followup_score(spark, messy_dir):
    result = predictions.predict_followup(spark, messy_dir)
    assert_matches_sql(
        result.drop("followup_score"),
        load_sql_definition("followup_candidates"),
        messy_dir,
    )
    assert result.toPandas().followup_score.between(0, 1).all()


def test_followup_scores_do_not_leak_holdout_labels(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    cutoff = date(2024, 7, 1)
    scored_df = followup.score_entries(tables.entries, tables.elements, cutoff)
    relabeled_df = tables.entries.withColumn(
        "followup", col("followup") | (col("received_on") >= cutoff)
    )
    rescored_df = followup.score_entries(relabeled_df, tables.elements, cutoff)
    assert_rows_equal(
        rescored_df.drop("followup"), collect_sorted_rows(scored_df.drop("followup"))
    )


def test_clusters_have_low_inertia_and_match_nearest_centroids(spark, sample_dir):
    pdf = predictions.facility_segments(spark, sample_dir).toPandas()
    shares = pdf[segments.SHARE_COLUMNS]
    features = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.5 * features.size
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97


def test_facilities_with_identical_features_share_a_cluster(spark, make_tables):
    tables = make_tables(
        [entry(unit="f1", period="junk"), entry(unit="f2", period="junk")]
    )
    assert_rows_equal(
        predictions.facility_segments(spark, tables.folder),
        [(uid, 0, 0, 0, 0, 0) for uid in ("f1", "f2")],
    )


def test_swapped_values_are_anomalous_but_uniform_scaling_is_not(spark, make_tables):
    rng = random.Random(1)
    baseline = {"visits": 400, "tests": 90, "packs": 200, "referrals": 20, "calls": 60}
    reports = {month: dict(baseline) for month in range(1, 13)}
    reports[4] = {uid: 3 * value for uid, value in baseline.items()}
    reports[9] |= {"visits": 90, "tests": 400}
    entries = [
        entry(
            str(round(value * rng.uniform(0.9, 1.1))), f"2024{month:02d}", element=uid
        )
        for month, values in reports.items()
        for uid, value in values.items()
    ]
    tables = make_tables(entries, data_elements=[element(uid) for uid in baseline])
    scores = {
        row.period_start.month: row
        for row in predictions.unusual_report_scores(spark, tables.folder).collect()
    }
    swapped = scores.pop(9)
    assert swapped.unusual_score > 2 * max(row.unusual_score for row in scores.values())
    assert swapped.expected_value == pytest.approx(
        baseline[swapped.worst_element_uid], rel=0.2
    )
    assert swapped.worst_element_uid in ("visits", "tests")


def test_anomaly_scores_include_every_report_and_rank_within_month(spark, make_tables):
    uids = ["visits", "tests", "packs"]
    injected_values = {"f1": "900", "f2": "30", "d": "30", "r": "10"}
    entries = [
        entry(
            injected_value if (month, uid) == (6, "tests") else "10",
            f"2024{month:02d}",
            unit_uid,
            uid,
        )
        for unit_uid, injected_value in injected_values.items()
        for month in range(1, 7)
        for uid in uids
    ]
    entries += [
        *(entry("10", "202406", "c", uid) for uid in uids),
        entry("10", "202407"),
    ]
    result = predictions.unusual_report_scores(
        spark, make_tables(entries, data_elements=map(element, uids)).folder
    )
    assert result.count() == 26
    expected_ranks = [("f1", 1, None), ("f2", 2, None), ("d", 2, None), ("r", 4, None)]
    recent_df = result.where("period_start >= '2024-06-01'").select(
        "unit_uid", "unusual_rank", "unscored_reason"
    )
    assert_rows_equal(
        recent_df,
        [*expected_ranks, ("c", None, "short_history"), ("f1", None, "few_figures")],
    )
