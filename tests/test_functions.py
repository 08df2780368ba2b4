"""Tests for the column functions against hand-computed values, with ANSI mode on (UTC) and off (non-UTC time zone)."""

from datetime import date, datetime
from itertools import permutations

import pytest

from tallyward.functions import arithmetic, periods, stamps, text, values
from tallyward.operators import quality
from tests.support import assert_rows_equal, create_df


@pytest.fixture(
    autouse=True,
    params=[("true", "UTC"), ("false", "America/Los_Angeles")],
    ids=["ansi", "lenient"],
)
def session_mode(request, settings):
    settings(
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        )
    )


def check(spark, schema, cases, *expressions):
    """Assert the expression results. Each case holds the inputs followed by the expected value of each expression."""
    assert_rows_equal(create_df(spark, schema, cases).select("*", *expressions), cases)


def test_values_are_parsed_by_value_type(spark):
    expected_by_type = {
        "INTEGER_ZERO_OR_POSITIVE": {"7": 7.0, "007": 7.0, "2147483647": 2147483647.0}
        | dict.fromkeys(["2147483648", "-1", "1.0", " 7", "7\n", "４２", "", None]),
        "PERCENTAGE": {"-1.5": -1.5, "150": 150.0}
        | dict.fromkeys([".5", "5.", "+5", "1e3", "NaN", "1d", "1,5"]),
        "NUMBER": {"3000000000": 3e9},
        "BOOLEAN": {
            "true": 1.0,
            "True": 1.0,
            "1": 1.0,
            "False": 0.0,
            "0": 0.0,
            "TRUE": None,
            "2": None,
        },
        "INTEGER": {"7": None},
        None: {"7": None},
    }
    cases = [
        (value_type, raw, expected)
        for value_type, type_cases in expected_by_type.items()
        for raw, expected in type_cases.items()
    ]
    check(spark, "kind STRING, raw STRING", cases, values.typed_value("raw", "kind"))


def test_supports_custom_value_type_rules(spark):
    rules = {**values.VALUE_RULES, "INTEGER": values.read_decimal}
    check(
        spark,
        "kind STRING, raw STRING",
        [("INTEGER", "-7", -7.0)],
        values.typed_value("raw", "kind", rules),
    )


def test_zero_and_missing_flags_are_exact_and_never_null(spark):
    cases = [
        ("0", True, False),
        (None, False, True),
        ("", False, True),
        ("  ", False, True),
    ]
    cases += [(raw, False, False) for raw in ("0.0", "00", "\t", "n/a")]
    check(
        spark,
        "raw STRING",
        cases,
        values.is_explicit_zero("raw"),
        values.is_missing("raw"),
    )


def test_period_start_parses_yyyymm_prefix(spark):
    cases = [
        ("202402", date(2024, 2, 1)),
        ("20240215", date(2024, 2, 1)),
        ("000112", date(1, 12, 1)),
    ]
    cases += [
        (code, None)
        for code in (
            "202413",
            "202400",
            "2024Q1",
            "2024-3",
            "20241",
            " 202401",
            "000001",
            "",
            None,
        )
    ]
    cases += [
        (f"{year}01", None)
        for year in (" 024", "+024", "-024", "24-1", "24 1", "202T", "２０２４")
    ]
    check(spark, "code STRING", cases, periods.period_start("code"))


def test_month_labels_and_indexes(spark):
    cases = [
        (date(2024, 4, 1), "2024-04", "2024-Q2", 651),
        (date(999, 12, 1), "0999-12", "0999-Q4", -11641),
    ]
    expressions = [
        periods.year_month("day"),
        periods.quarter_label("day"),
        periods.month_index("day"),
    ]
    check(spark, "day DATE", [*cases, (None, None, None, None)], *expressions)
    check(
        spark,
        "index INT",
        [(periods.date_to_month_index(day), day) for day, *_ in cases],
        periods.month_start("index"),
    )


def test_timestamps_default_to_utc_without_offset(spark):
    cases = [
        ("2024-03-10T02:30:00.000", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10 02:30", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10", datetime(2024, 3, 10)),
        ("1969-12-31T23:59:59.25", datetime(1969, 12, 31, 23, 59, 59, 250000)),
        ("2024-03-10T02:30Z", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10T02:30:00+09:00", datetime(2024, 3, 9, 17, 30)),
        ("2024-03-10T22:30:00.000-0530", datetime(2024, 3, 11, 4, 0)),
    ]
    invalid_timestamps = [
        "2024",
        "2024-03",
        "10:30",
        "2024-02-30",
        "31/12/2023 09:15",
        "0000-01-01T00:00:00.000",
        "now",
        "",
    ]
    invalid_timestamps += [
        "12024-3-10T02:30:00.000",
        " 2024-3-10T02:30:00.000",
        "2024-03-10X02:30:00.000",
    ]
    check(
        spark,
        "stamp STRING",
        cases + [(raw, None) for raw in [*invalid_timestamps, None]],
        stamps.parse_timestamp("stamp"),
    )


def test_flags_late_when_utc_date_is_over_sixty_days_after_period_end(spark):
    cases = [
        ("202401", "2024-03-31T23:59:59", 60, False),
        ("202401", "2024-04-01T00:00:00", 61, True),
        ("202401", "2024-04-01T08:00:00+09:00", 60, False),
        ("202401", "2024-01-20", -11, False),
        ("202401", None, None, False),
        ("2024Q1", "2025-01-01", None, False),
    ]
    df = create_df(spark, "period_code STRING, last_updated STRING", cases).selectExpr(
        "*", "'1' AS raw_value"
    )
    flagged_df = quality.with_flags(df)
    assert_rows_equal(
        flagged_df.select(
            "period_code", "last_updated", "days_since_period_end", "is_late_reported"
        ),
        cases,
    )


def test_percentages_are_rounded_from_exact_ratio(spark):
    cases = [(23, 80, 28.8), (1, 3, 33.3), (3, 2, 150.0), (1, 0, None), (1, None, None)]
    check(
        spark,
        "part BIGINT, whole BIGINT",
        cases,
        arithmetic.rounded_percent("part", "whole"),
    )


def test_rounded_sum_is_exact_and_handles_large_values(spark):
    groups = {
        "half": [0.285],
        "negative": [-1.0, -0.005],
        "tenths": [0.1] * 3,
        "huge": [1e40, 1.0],
        "none": [None],
    }
    df = create_df(
        spark,
        "name STRING, value DOUBLE",
        [(name, v) for name, group in groups.items() for v in group],
    )
    totals = dict(df.groupBy("name").agg(arithmetic.rounded_sum("value", 2)).collect())
    assert totals == {
        "half": 0.29,
        "negative": -1.01,
        "tenths": 0.3,
        "huge": 1e40,
        "none": None,
    }


def test_rounded_sum_avoids_catastrophic_cancellation_in_any_order(spark):
    orderings = [
        ordering
        for large in (1e17, 1e45)
        for ordering in permutations([large, 7.0, 0.125, -large])
    ]
    df = create_df(
        spark,
        "trial INT, value DOUBLE",
        [(trial, v) for trial, ordering in enumerate(orderings) for v in ordering],
    )
    assert {
        total
        for _, total in df.groupBy("trial")
        .agg(arithmetic.rounded_sum("value", 2))
        .collect()
    } == {7.13}


def test_name_normalization_changes_only_case_and_spaces(spark):
    cases = [
        (" ÉMILE  B ", "émile  b", "émile b"),
        ("\tA", "\ta", "\ta"),
        ("  ", None, None),
        (None, None, None),
    ]
    check(
        spark,
        "name STRING",
        cases,
        text.normalize_account_name("name"),
        text.normalize_unit_name("name"),
    )
