"""Tests for reading and writing JSON exports. The malformed files are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pytest

from tallyward.model import ENTRY_COLUMNS
from tallyward.sources import exports
from tallyward.sources.tables import Tables
from tallyward.stores.export_files import ValueExports, write_export_files
from tests.messy_tables import generate_messy_tables, build_value_export
from tests.support import (
    assert_rows_equal,
    entry,
    create_df,
    physical_plan,
    collect_sorted_rows,
)

FILE_SCHEMA = "file_id BIGINT, json_text STRING"


def is_one_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_entries_round_trip_regardless_of_json_formatting(spark):
    entries = generate_messy_tables()["data_values"][:300]
    payloads = [
        build_value_export(entries),
        build_value_export(entries, indent=3, ensure_ascii=False, sort_keys=True),
    ]
    flattened_df = exports.flatten_entries(
        create_df(spark, FILE_SCHEMA, enumerate(payloads))
    ).select(*ENTRY_COLUMNS)
    assert_rows_equal(
        flattened_df,
        [tuple(row[column] for column in ENTRY_COLUMNS) for row in entries] * 2,
    )


def test_corrupted_file_is_readable_iff_it_is_a_single_json_object(spark):
    valid_json = build_value_export(
        [entry(comment_text='a "b" é', followup=True), entry(None, followup="false")]
    )
    rng = random.Random(3)
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)]
    payloads += [
        f"{valid_json}]",
        f"{valid_json},{valid_json}",
        f'{valid_json},{{"_frame_end":1}}]',
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    fuzz_tokens = ["", *"{}[],:\"\\'\n\t0x", "NaN", "null", "\\x", "\\u12", "/**/"]
    for _ in range(6000):
        offset = rng.randrange(len(valid_json))
        payloads.append(
            valid_json[:offset]
            + rng.choice(fuzz_tokens)
            + valid_json[offset + rng.choice([0, 1, 1, 4]) :]
        )
    parsed_df = exports.parse_files(
        create_df(spark, FILE_SCHEMA, enumerate(payloads)), exports.ENTRY_LAYOUT
    )
    results = collect_sorted_rows(parsed_df.select("json_text", "is_readable"))
    assert [
        (payload, is_readable)
        for payload, is_readable in results
        if is_readable != is_one_json_object(payload)
    ] == []


def test_field_type_mismatch_does_not_drop_other_records(spark):
    payload = '{"organisationUnits": [{"id": "a", "level": "high", "parent": 3}, {"id": "b", "level": 2}]}'
    units_df = exports.flatten_records(
        create_df(spark, FILE_SCHEMA, [(1, payload)]), exports.UNIT_LAYOUT
    )
    assert_rows_equal(
        units_df.select("unit_uid", "unit_level"), [("a", None), ("b", 2)]
    )


def test_file_records_are_parsed_once(spark, messy_dir):
    entries_df = exports.flatten_entries(Tables(spark, messy_dir).value_files).filter(
        "unit_uid IS NOT NULL"
    )
    assert physical_plan(entries_df).count("StructField(dataValues") == 1


def test_archived_exports_can_be_written_back_as_files(spark, tmp_path):
    payloads = [
        build_value_export([entry("é")], indent=2, ensure_ascii=False),
        build_value_export([entry("2")]),
        None,
    ]
    write_export_files(
        create_df(spark, FILE_SCHEMA, enumerate(payloads)), str(tmp_path / "week 1")
    )
    file_contents = sorted(
        path.read_text("utf-8") for path in (tmp_path / "week 1").glob("part-*")
    )
    assert file_contents == sorted(f"{payload or ''}\n" for payload in payloads)


def test_value_exports_are_split_by_size_and_leave_no_stale_files(spark, output):
    def create_values_df(count: int, country: str):
        column_names = [
            "element_uid",
            "period_code",
            "unit_uid",
            "combo_uid",
            "attribute_uid",
            "raw_value",
        ]
        literal_exprs = [
            "timestamp(NULL) AS updated_at",
            f"'{country}' AS country_name",
            "'2024-01' AS year_month",
        ]
        return spark.range(count).selectExpr(
            *(f"string(id) AS {name}" for name in column_names), *literal_exprs
        )

    store = ValueExports(output)
    store.write(create_values_df(5, "Gone"))
    store.write(
        create_values_df(90, "é" * 300).union(create_values_df(1, "")),
        entries_per_file=30,
    )
    documents = [
        json.loads(path.read_text("utf-8")) for path in Path(store.path).rglob("*.json")
    ]
    assert sorted(document["country"] for document in documents) == [
        "",
        *["é" * 300] * 3,
    ]
    assert_rows_equal(
        store.read().groupBy("country_name").count(), [("", 1), ("é" * 300, 90)]
    )


def test_older_snapshot_is_parsed_only_if_newer_ones_have_no_records(
    spark, monkeypatch
):
    payloads = {
        2021: '{"programs": [{"id": "old"}]}',
        2022: '{"programs": [{"id": "new"}]}',
        2023: '{"programs": [{"id"',
    }
    files_df = create_df(
        spark,
        "snapshot_date DATE, json_text STRING",
        [(date(year, 1, 1), payload) for year, payload in payloads.items()],
    )
    parsed_years = []
    original_parse_files = exports.parse_files

    def spy_parse_files(snapshot_df, layout):
        parsed_years.extend(row.snapshot_date.year for row in snapshot_df.collect())
        return original_parse_files(snapshot_df, layout)

    monkeypatch.setattr(exports, "parse_files", spy_parse_files)
    assert_rows_equal(
        exports.latest_records(files_df, exports.PROGRAM_LAYOUT).select("program_uid"),
        [("new",)],
    )
    assert parsed_years == [2023, 2022]
