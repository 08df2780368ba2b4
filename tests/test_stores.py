"""Test store writes, incremental updates and failure recovery."""

from datetime import date

from tallyward.definitions import load_sql_definition
from tallyward.plans import metadata, trends
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.current_values import CurrentValues
from tests.messy_tables import build_unit_export
from tests.stops import stopping_before
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_parquet_mtimes,
    entry,
    create_df,
    build_unit_tree,
)

KEY_AMOUNT_SCHEMA = "key STRING, amount BIGINT"


def test_report_can_be_written_as_single_file(spark, output):
    assert (
        output.write("report", spark.range(0, 9, 1, 3), single_file=True).count() == 9
    )
    assert len(get_parquet_mtimes(output.path("report"))) == 1


def test_invalid_rules_are_quarantined_with_reasons(spark, make_tables, output):
    comparisons = [
        ("visits", "<", "tests"),
        ("Visits", "< ", "tests"),
        ("visits", None, None),
    ]
    columns = ["rule_id", "left_element_uid", "comparison", "right_element_uid"]
    rules = [
        dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(comparisons)
    ]
    trends.validation_rule_violations(
        spark, make_tables(validation_rules=rules).folder, output.root
    )
    expected = [
        (1, ["comparison", "left_element_uid"]),
        (2, ["comparison", "right_element_uid"]),
    ]
    assert_rows_equal(
        output.read("unusable_rules").select("rule_id", "problems"), expected
    )


def test_batch_commit_is_idempotent_and_atomic(spark, output):
    table = AppendTable(output, "log", KEY_AMOUNT_SCHEMA)
    table.commit(create_df(spark, KEY_AMOUNT_SCHEMA, [("a", 1)]), 0)
    table.commit(create_df(spark, KEY_AMOUNT_SCHEMA, [("again", 1)]), 0)
    create_df(spark, KEY_AMOUNT_SCHEMA, [("torn", 1)]).write.parquet(
        f"{table.path}/batch=1"
    )
    assert_rows_equal(table.read(), [("a", 1, 0)])
    table.commit(create_df(spark, KEY_AMOUNT_SCHEMA, [("b", 2)]), 1)
    assert_rows_equal(table.read(), [("a", 1, 0), ("b", 2, 1)])


def test_upsert_reads_are_consistent_before_and_after_snapshot(spark, output):
    table = UpsertTable(output, "totals", KEY_AMOUNT_SCHEMA, ["key"], snapshot_every=3)
    for batch_id, increments in enumerate(
        [[("a", 1), (None, 1)], [("a", 2), ("b", 5)], [], [(None, 4)]]
    ):
        table.commit(
            table.plus(
                create_df(spark, KEY_AMOUNT_SCHEMA, increments), before=batch_id
            ),
            batch_id,
        )
    assert_rows_equal(table.read(), [("a", 3, 1), ("b", 5, 1), (None, 5, 3)])
    assert_rows_equal(table.read(before=1), [("a", 1, 0), (None, 1, 0)])
    assert not any("totals/batch=0" in path for path in table.read().inputFiles())


def test_merge_matches_existing_rows_with_mistyped_years(make_tables, output):
    store = CurrentValues(output)
    period_codes = ["000101", "158210", "999912"]
    for value in ("2", "1"):
        store.merge(make_tables([entry(value, code) for code in period_codes]).entries)
    assert_rows_equal(
        store.read().select("period_code", "raw_value"),
        [(code, "2") for code in period_codes],
    )


def test_unit_history_merges_each_new_snapshot_once(spark, make_tables, output):
    snapshots = [
        build_unit_tree("/c", "/c/a", "/c/b"),
        build_unit_tree("/c", "/c/b/a"),
        build_unit_tree("/c", "/c/b/a", "/c/b"),
    ]
    files = [
        {
            "file_id": n,
            "snapshot_date": date(2022 + n, 1, 1),
            "json_text": build_unit_export(units),
        }
        for n, units in enumerate(snapshots)
    ]
    for available_files in (files[:1], files, files):
        data_dir = make_tables(org_unit_files=available_files).folder
        history_df = metadata.org_unit_history(spark, data_dir, output.root)
        assert_matches_sql(
            history_df, load_sql_definition("org_unit_history"), data_dir
        )


def test_unit_history_matches_full_rebuild_after_late_pages_and_backdated_snapshots(
    spark, make_tables, output
):
    pages = [
        (2022, ["/c", "/c/a"]),
        (2024, ["/c"]),
        (2024, ["/c/a"]),
        (2023, ["/c", "/c/b"]),
        (2021, ["/c"]),
    ]
    files = [
        {
            "file_id": n,
            "snapshot_date": date(year, 1, 1),
            "json_text": build_unit_export(build_unit_tree(*paths)),
        }
        for n, (year, paths) in enumerate(pages)
    ]
    for file_count in range(2, len(files) + 1):
        data_dir = make_tables(org_unit_files=files[:file_count]).folder
        if file_count == len(files):
            with stopping_before("merged_snapshots"):
                metadata.org_unit_history(spark, data_dir, output.root)
        history_df = metadata.org_unit_history(spark, data_dir, output.root)
        assert_matches_sql(
            history_df, load_sql_definition("org_unit_history"), data_dir
        )
