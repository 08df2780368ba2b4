"""Tests for the shuffle, sort and storage overhead of jobs."""

import re
from itertools import product
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from tallyward.operators import skew
from tallyward.plans import trends, warehouse
from tallyward.stores.current_values import CurrentValues
from tallyward.streaming import (
    anomaly_alerts,
    delivery_gate,
    fact_feed,
    overdue_reports,
)
from tests.messy_tables import build_value_export
from tests.support import assert_rows_equal, entry, build_unit_tree


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    sorts_by_folder: bool


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def writes(monkeypatch) -> list[CapturedWrite]:
    """Capture every Parquet or JSON write."""
    captured = []

    def with_capture(write):
        def capture_and_write(writer, path, *args, **options):
            max_concurrent_writers = writer._spark.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            captured.append(
                CapturedWrite(
                    path, get_formatted_plan(writer._df), max_concurrent_writers == "0"
                )
            )
            write(writer, path, *args, **options)

        return capture_and_write

    for name in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_capture(getattr(DataFrameWriter, name))
        )
    return captured


def count_shuffles(writes: list[CapturedWrite], *columns: str) -> int:
    """Count the shuffles whose input includes all the given columns."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(write.plan for write in writes)
    )
    return sum(
        all(f"{name}#" in input_columns for name in columns)
        for input_columns in exchange_inputs
    )


@pytest.fixture
def large_registry(make_tables, settings):
    """Return a factory for tables with `org_units` too large to broadcast and 20% of facilities in one district."""
    districts = [f"/c/r/d{max(0, n // 5 - 7)}" for n in range(200)]
    units = build_unit_tree(
        "/c",
        "/c/r",
        *dict.fromkeys(districts),
        *(f"{path}/f{n}" for n, path in enumerate(districts)),
    )
    entry_keys = product(range(200), ("visits", "tests"), (1, 2))
    valid_entries = [
        entry(str(n * month), f"20240{month}", f"f{n}", element)
        for n, element, month in entry_keys
    ]
    edge_cases = [
        valid_entries[9],
        entry(unit="gone"),
        entry(period="2024Q1"),
        entry(None, element="gone"),
        entry(unit=None),
    ]

    def build_tables(*extra_entries: dict):
        tables = make_tables(
            [*valid_entries, *edge_cases, *extra_entries], org_units=units
        )
        broadcast_threshold = max(
            map(skew.source_bytes, (tables.elements, tables.combos, tables.programs))
        )
        settings({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)})
        assert not skew.is_small(tables.units) and not skew.is_small(tables.entries)
        return tables

    return build_tables


def test_replay_batches_exports_into_few_files_and_preserves_parseability(
    spark, make_tables, output
):
    export = build_value_export([entry("4")], indent=1)
    # Synthetic malformed exports: truncated, concatenated, empty, or with an unescaped newline inside a string.
    malformed = [
        export[:-9],
        f"{export}\n{export}",
        "",
        None,
        export.replace("visits", "vis\nits"),
    ]
    payloads = enumerate([export, export.replace("\n", "\r\n")] * 100 + malformed)
    received_on = entry()["received_on"]
    tables = make_tables(
        value_files=[
            {"file_id": n, "received_on": received_on, "json_text": payload}
            for n, payload in payloads
        ]
    )
    result = fact_feed.stream_files_to_fact(spark, tables.folder, output.root)
    assert_rows_equal(result, [("Eye Care", "2024-01", 200, 1, 0, 800.0)])
    assert (
        len(spark.read.text(output.path("inbox")).inputFiles())
        <= spark.sparkContext.defaultParallelism
    )


def test_alerts_reflect_changes_at_both_ends_of_year_without_collect_set(
    make_tables, output, writes
):
    baseline = [
        entry(value, f"2023{month:02d}")
        for month, value in enumerate(["9", "11"] * 3, 7)
    ]
    initial_tables = make_tables([*baseline[:-1], entry("50", "202406")])
    job = anomaly_alerts.AnomalyAlerts(
        output, initial_tables.elements, initial_tables.units
    )
    job.update(initial_tables.entries, 0)
    assert job.result().isEmpty()
    job.update(make_tables([entry("10", "202301"), baseline[-1]]).entries, 1)
    assert_rows_equal(
        job.result().selectExpr("string(period_start)", "direction"),
        [("2024-06-01", "high")],
    )
    assert not any("collect_set" in write.plan for write in writes)


def test_warehouse_load_shuffles_entries_only_for_fact_and_row_level_trends(
    spark, large_registry, output, writes
):
    assert (
        warehouse.run_warehouse(
            spark, large_registry().folder, output.root, form="tables"
        )
        == 0
    )
    row_counts_df = warehouse.get_stored_row_counts(output)
    assert_rows_equal(
        row_counts_df.filter("row_count = 804").select("dataset"),
        [("fact",), ("mom_change",), ("rolling_average",)],
    )
    assert (
        count_shuffles(writes, "raw_value"),
        count_shuffles(writes, "raw_value", "unit_path"),
    ) == (3, 0)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the task size limit so that a few kilobytes of input need more than 200 tasks."""
    monkeypatch.setattr(skew, "_MAX_TASK_BYTES", 10)


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count among the shuffles that AQE will not coalesce."""
    return max(
        map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_formatted_plan(df))),
        default=0,
    )


def test_current_values_read_uses_bounded_partition_size(
    large_registry, make_tables, output, request
):
    store = CurrentValues(output)
    store.merge(large_registry().entries)
    store.merge(
        make_tables([entry("999", unit="f5"), entry("998", unit="new")]).entries
    )
    stored_df = store.read().filter(
        "unit_uid IN ('f5', 'new') AND element_uid = 'visits'"
    )
    assert_rows_equal(
        stored_df.select("raw_value", "batch"), [("999", 1), ("998", 1), ("10", 0)]
    )
    request.getfixturevalue("tiny_tasks")
    assert max_shuffle_partitions(store.read()) > 200


def test_series_sort_uses_bounded_partition_size(spark, large_registry, tiny_tasks):
    runs_df = trends.repeated_value_runs(spark, large_registry().folder)
    assert max_shuffle_partitions(runs_df) > 200
    assert not re.search(
        r"hashpartitioning\(unit_uid.*ENSURE_REQUIREMENTS", get_formatted_plan(runs_df)
    )


def test_overdue_reports_inbox_is_written_without_sorting(spark, make_tables, writes):
    assert overdue_reports.stream_overdue_reports(
        spark, make_tables([entry()]).folder
    ).isEmpty()
    assert [write.sorts_by_folder for write in writes if "/inbox/" in write.path] == [
        False
    ]


def test_delivery_gate_inbox_is_written_without_sorting(spark, large_registry, writes):
    result = delivery_gate.stream_delivery_gate(spark, large_registry().folder)
    assert_rows_equal(
        result.select("entry_count", "quarantined_count", "unresolved_count"),
        [(805, 1, 2)],
    )
    assert count_shuffles(writes, "element_uid", "unit_uid") == 0
    assert [write.sorts_by_folder for write in writes if "/inbox/" in write.path] == [
        False
    ]


def get_dictionary_encoded_columns(df: DataFrame) -> set[str]:
    """Return the columns that have a dictionary page in any of the DataFrame's Parquet files."""
    footers = map(pq.read_metadata, df.inputFiles())
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    column_chunks = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    return {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    }
