"""Test streaming state across micro-batches and exactly-once processing after mid-batch failures."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyward.operators.skew import source_bytes
from tallyward.sources.tables import ENTRY_SCHEMA
from tallyward.streaming.anomaly_alerts import AnomalyAlerts
from tallyward.streaming.completeness import LiveCompleteness
from tallyward.streaming.corrected_volumes import CorrectedVolumes
from tallyward.streaming.delivery_gate import DeliveryQualityGate, stream_delivery_gate
from tallyward.streaming.entry_sessions import EntrySessions
from tallyward.streaming.fact_feed import FactIngestion, stream_files_to_fact
from tallyward.streaming.job import watch_entries, read_export_stream
from tallyward.streaming.latest_values import LatestValues
from tallyward.streaming.overdue_reports import OverdueReports
from tallyward.streaming.period_close import PeriodClose
from tallyward.streaming.replay import replay_entries
from tests.messy_tables import build_value_export
from tests.stops import stopping_before
from tests.support import create_arrow_table, assert_rows_equal, element, entry

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def tables(make_tables):
    return make_tables()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that runs entries as one batch. `fail_on` fails that table's commit, then restarts the job."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(job, *entries: dict, fail_on: str | None = None):
        pq.write_table(
            create_arrow_table(entries, ENTRY_SCHEMA),
            input_dir / f"{next(file_ids)}.parquet",
        )
        if fail_on:
            with stopping_before(f"/{fail_on}/"):
                job.catch_up(watch_entries(spark, str(input_dir)))
        job.catch_up(watch_entries(spark, str(input_dir)))
        return job.result()

    return run_batch


def test_exports_are_ingested_into_fact_table_exactly_once(
    spark, tables, output, tmp_path
):
    input_dir = tmp_path / "exports"
    job = FactIngestion(output, tables.lookups)
    input_dir.mkdir()
    export = build_value_export([entry("4"), entry(unit=None)], indent=1)
    (input_dir / "first.json").write_text(export)
    (input_dir / "cut.json").write_text(export[:-9])
    with stopping_before("/streamed_fact/"):
        job.catch_up(read_export_stream(spark, str(input_dir)))
    assert job.result().isEmpty()
    (input_dir / "resent.json").write_text(export)
    job.catch_up(read_export_stream(spark, str(input_dir)))
    assert_rows_equal(job.result(), [("Eye Care", "2024-01", 2, 1, 0, 8.0)])
    assert_rows_equal(
        job.quarantine.read().select("file_name"), [("first.json",), ("resent.json",)]
    )


def test_export_replay_supports_hadoop_only_filesystem(spark, make_tables, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./root", tmp_path.as_uri()
    )
    export = {
        "received_on": MARCH,
        "json_text": build_value_export([entry("4")], indent=1),
    }
    tables = make_tables(value_files=[export | {"file_id": n} for n in (1, 2)])
    result = stream_files_to_fact(spark, tables.folder, "viewfs://shared/root/output")
    assert_rows_equal(result, [("Eye Care", "2024-01", 2, 1, 0, 8.0)])


def test_out_of_order_entry_does_not_overwrite_newer_value(feed, output):
    job = LatestValues(output)
    feed(
        job,
        entry("5", last_updated="2024-02-10", received_on=FEBRUARY),
        fail_on="latest_values",
    )
    result = feed(job, entry("9", last_updated="2024-02-09", received_on=MARCH))
    assert_rows_equal(
        result.select("raw_value", "first_received", "last_received"),
        [("5", FEBRUARY, MARCH)],
    )


def test_correction_retracts_previous_value(feed, tables, output):
    job = CorrectedVolumes(output, tables.elements, tables.units)
    assert_rows_equal(
        feed(job, entry("5"), entry("7", unit="f2")),
        [("C", "visits", JANUARY, 2, 2, 12.0)],
    )
    result = feed(
        job,
        entry("5"),
        entry(None, unit="f2", last_updated="2024-03-01"),
        fail_on="corrected_volumes",
    )
    assert_rows_equal(result, [("C", "visits", JANUARY, 2, 1, 5.0)])


def test_completeness_target_date_uses_received_date_not_processing_order(
    feed, tables, output
):
    job = LiveCompleteness(output, tables.elements, tables.units, tables.programs)
    assert feed(job, entry(unit="unknown"), entry(element="share")).isEmpty()
    assert_rows_equal(
        feed(job, entry(received_on=date(2024, 9, 9))),
        [("f1", JANUARY, 1, 2, 50.0, None)],
    )
    result = feed(
        job, entry(received_on=FEBRUARY), entry(element="tests", received_on=MARCH)
    )
    assert_rows_equal(result, [("f1", JANUARY, 2, 2, 100.0, MARCH)])


def test_quality_gate_evaluates_daily_totals_across_batches(feed, tables, output):
    job = DeliveryQualityGate(output, tables.elements, tables.combos, tables.units)
    assert (
        not feed(job, entry(unit=None), entry(unit="gone", combo_uid=None))
        .first()
        .passed
    )
    assert_rows_equal(
        feed(job, *[entry()] * 8, fail_on="quarantined_entries"),
        [(date(2024, 2, 5), 10, 1, 1, 0.1, True)],
    )
    assert job.quarantine.read().count() == 1


@pytest.mark.parametrize("digits", [20, 45, 400])
def test_correcting_extreme_value_restores_exact_total(
    feed, make_tables, output, digits
):
    tables = make_tables(data_elements=[element("visits", "NUMBER")])
    job = CorrectedVolumes(output, tables.elements, tables.units)
    assert feed(
        job, entry("7"), entry("9" * digits, unit="f2")
    ).first().volume == float("9" * digits)
    assert (
        feed(job, entry("5", unit="f2", last_updated="2024-03-01")).first().volume
        == 12.0
    )


def test_repeated_replay_ingests_new_rows_once_regardless_of_date(
    spark, make_tables, output
):
    initial = [entry(received_on=FEBRUARY), entry(received_on=MARCH)]
    data_dir = make_tables(
        [
            *initial,
            initial[1],
            entry("2", received_on=MARCH),
            entry(received_on=JANUARY),
        ]
    ).folder
    stream_delivery_gate(spark, make_tables(initial).folder, output.root)
    for failure_point in ("/delivered_days/", "/_finished/"):
        with stopping_before(failure_point):
            stream_delivery_gate(spark, data_dir, output.root)
    for _ in range(2):
        result = stream_delivery_gate(spark, data_dir, output.root)
        assert_rows_equal(
            result.select("received_on", "entry_count"),
            [(JANUARY, 1), (FEBRUARY, 1), (MARCH, 3)],
        )


def test_repeated_replay_ingests_new_exports_once_regardless_of_date(
    spark, make_tables, output
):
    days = enumerate([MARCH, MARCH, JANUARY])
    exports = [
        {
            "file_id": n,
            "received_on": day,
            "json_text": build_value_export([entry("4")]),
        }
        for n, day in days
    ]
    for available_files in (exports[:1], exports, exports):
        result = stream_files_to_fact(
            spark, make_tables(value_files=available_files).folder, output.root
        )
        assert_rows_equal(result.select("row_count"), [(len(available_files),)])


def test_replay_splits_input_into_batches_by_max_bytes(make_tables, output):
    tables = make_tables(
        [
            entry(received_on=JANUARY),
            *(entry(str(n), received_on=MARCH) for n in range(199)),
        ]
    )
    job = DeliveryQualityGate(output, tables.elements, tables.combos, tables.units)
    result = replay_entries(
        job, tables.entries, max_bytes=source_bytes(tables.entries) // 4 + 1
    )
    assert_rows_equal(
        result.select("received_on", "entry_count"), [(JANUARY, 1), (MARCH, 199)]
    )
    assert len(job.verdicts.batches()) == 5


def test_closed_period_is_published_once_and_immutable(feed, tables, output):
    job = PeriodClose(output, tables.elements, tables.units)
    close_date = date(2024, 3, 31)
    assert not feed(job, entry("5", received_on=close_date)).first().is_closed
    assert job.published.read().isEmpty()
    post_close_entry = entry(unit=None, received_on=date(2024, 4, 1))
    feed(
        job,
        entry("2", received_on=close_date),
        post_close_entry,
        fail_on="published_totals",
    )
    result = feed(
        job, entry("40", received_on=date(2024, 4, 1)), entry("60", received_on=MARCH)
    )
    assert_rows_equal(result, [("C", JANUARY, 2, 2, 7.0, 100.0, True)])
    assert_rows_equal(job.published.read(), [("C", JANUARY, 2, 7.0, 1)])
    assert_rows_equal(job.diverted.read().select("raw_value"), [("40",), ("60",)])


def test_overdue_alert_is_raised_then_resolved_when_report_arrives(
    feed, tables, output
):
    job = OverdueReports(output, tables.units)
    deadline = date(2024, 4, 29)
    assert feed(job, entry(), entry(unit="gone", received_on=deadline)).isEmpty()
    result = feed(
        job, entry(unit=None, received_on=date(2024, 4, 30)), fail_on="overdue_reports"
    )
    assert_rows_equal(result, [("f1", FEBRUARY, deadline, None)])
    result = feed(job, entry(period="202402", received_on=date(2024, 5, 6)))
    assert_rows_equal(result, [("f1", FEBRUARY, deadline, date(2024, 5, 6))])


def test_late_entries_raise_and_retract_alerts_for_later_months(feed, tables, output):
    job = AnomalyAlerts(output, tables.elements, tables.units)
    entries = [
        entry(value, f"2024{month:02d}")
        for month, value in enumerate(["9", "11"] * 3 + ["50"], 1)
    ]
    assert feed(job, *entries[1:]).isEmpty()
    result = feed(job, entries[0], fail_on="anomaly_alerts")
    assert_rows_equal(
        result.select("period_start", "direction"), [(date(2024, 7, 1), "high")]
    )
    assert feed(job, entry(None, "202403", last_updated="2024-12-01")).isEmpty()


def test_late_entry_merges_two_sessions(feed, output):
    def make_entry_at(time: str, **overrides) -> dict:
        return entry(
            last_updated=f"2024-02-05T{time}", **{"stored_by": "ann"} | overrides
        )

    job = EntrySessions(output)
    assert (
        feed(
            job,
            make_entry_at("09:40"),
            make_entry_at("10:00"),
            make_entry_at("11:00", unit="f2"),
            make_entry_at("11:30:00.001"),
        ).count()
        == 3
    )
    result = feed(
        job, make_entry_at("10:30", stored_by=" ANN"), fail_on="entry_sessions"
    )
    isolated_event_time = datetime(2024, 2, 5, 11, 30, 0, 1000)
    merged_session = (
        "ann",
        datetime(2024, 2, 5, 9, 40),
        datetime(2024, 2, 5, 11),
        4,
        2,
    )
    assert_rows_equal(
        result,
        [merged_session, ("ann", isolated_event_time, isolated_event_time, 1, 1)],
    )
