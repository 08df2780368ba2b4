"""Test jobs against hand-computed results on small inputs: ties, null groups, year boundaries and exact thresholds.

Unless an example says otherwise, country C has region R, district D and the facilities F1 and F2, and its only
program, Eye Care, expects the counts `visits` and `tests`; `share` is a rate.
"""

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tallyward.catalog import discover_jobs
from tests.messy_tables import (
    build_metadata_export,
    build_program_export,
    build_unit_export,
    build_value_export,
)
from tests.support import (
    SMALL_METADATA,
    assert_rows_equal,
    element,
    entry,
    program,
    collect_sorted_rows,
    build_unit_tree,
    unit,
    write_tables,
)

UNITS = SMALL_METADATA["org_units"]
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
LATER_UPDATE = {"last_updated": "2024-03-01"}

# Maps each job name to a function that returns its input tables and expected rows.
EXAMPLES: dict[str, Callable[[], tuple[dict, list[tuple]]]] = {}


def example(case):
    EXAMPLES[case.__name__] = case
    return case


def build_monthly_entries(values: list, **columns) -> list[dict]:
    """Build one entry per month starting in January 2023, skipping months whose value is None."""
    periods = (
        f"{2023 + month // 12}{month % 12 + 1:02d}" for month in range(len(values))
    )
    return [
        entry(str(value), period, **columns)
        for value, period in zip(values, periods)
        if value is not None
    ]


def build_archive(*dated_exports: tuple[date, str]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "snapshot_date": export_date,
            "received_on": export_date,
            "json_text": json_text,
        }
        for file_id, (export_date, json_text) in enumerate(dated_exports)
    ]


def build_small_archives() -> dict:
    metadata = build_metadata_export(
        SMALL_METADATA["data_elements"], SMALL_METADATA["option_combos"]
    )
    programs = build_program_export(SMALL_METADATA["health_programs"])
    pages = [
        (JANUARY, build_unit_export(UNITS[:2])),
        (JANUARY, build_unit_export(UNITS[2:])),
        (MARCH, build_unit_export(UNITS)[:-1]),
    ]
    return {
        "metadata_files": build_archive(
            (DECEMBER, metadata), (DECEMBER, programs), (JANUARY, metadata)
        ),
        "org_unit_files": build_archive(*pages),
    }


@example
def ingest_stats():
    export = build_value_export([entry(), entry(element=""), entry(unit=None)])
    files = build_archive((MARCH, export), (MARCH, export), (MARCH, export[:-1]))
    return build_small_archives() | {"value_files": files}, [(6, 2, 4, 1, 2, 1)]


@example
def warehouse_run_log():
    first_export = build_value_export(
        [entry(unit="gone", combo_uid=None), entry(period=None)]
    )
    second_export = build_value_export([entry(element="gone")] * 8)
    files = build_archive(
        (MARCH, first_export),
        (MARCH, first_export[:-1]),
        (MARCH, "{}"),
        (date(2025, 5, 1), second_export),
    )
    expected = [(1, 3, 1, 2, 1, 1, 0, 1, 1, 1, 2), (2, 4, 1, 10, 1, 9, 8, 1, 1, 9, 0)]
    return build_small_archives() | {"value_files": files}, expected


@example
def load_metadata_files():
    full_element = {
        "id": "a",
        "name": "A",
        "valueType": "NUMBER",
        "aggregationType": "SUM",
        "zeroIsSignificant": False,
    }
    full_element |= {
        "categoryCombo": {"name": "Age"},
        "dataElementGroups": [{"name": "Z"}, {"name": "Y"}],
    }
    json_text = json.dumps(
        {
            "dataElements": [
                full_element,
                full_element,
                {"id": "a", "dataElementGroups": []},
            ],
            "categoryOptionCombos": [{}],
        }
    )
    return {
        "metadata_files": build_archive((JANUARY, json_text), (MARCH, json_text[:-1]))
    }, [
        (JANUARY, "element", "a", "A", "NUMBER", "SUM", False, "Age", ["Z", "Y"]),
        (JANUARY, "element", "a", None, None, None, None, None, []),
        (JANUARY, "combo", *[None] * 7),
    ]


@example
def load_org_unit_files():
    pages = [
        (JANUARY, build_unit_export(UNITS[3:4])),
        (JANUARY, build_unit_export([UNITS[3], unit("f1", code="X")])),
    ]
    return {"org_unit_files": build_archive(*pages)}, [
        (JANUARY, "f1", "F1", None, 4, "/c/r/d/f1", "d", ["Clinic"]),
        (JANUARY, "f1", None, "X", None, None, None, None),
    ]


@example
def load_program_files():
    export = build_program_export(
        [program("p", "Eyes", "C", ["a", "a", None]), program("q", "Ears", "C", [])]
    )
    expected = [
        (JANUARY, "p", None, "Eyes", "C", None, uid) for uid in ("a", "a", None)
    ]
    return {"metadata_files": build_archive((JANUARY, export))}, expected


@example
def dim_data_element():
    tables = {
        "data_elements": [
            element("a", "TEXT"),
            element("a", "TEXT"),
            element("A", None),
        ],
        "data_values": [entry()],
    }
    return tables, [("a", "A", "TEXT"), ("A", "A", None)]


@example
def dim_org_unit():
    entries = [
        entry(),
        entry(),
        entry(unit="d"),
        entry(unit=""),
        entry(unit="f2", period=None),
    ]
    return {"data_values": entries}, [
        ("f1", "F1", "D", "R", "C", 4),
        ("d", "D", "D", "R", "C", 3),
        ("", *[None] * 5),
    ]


@example
def dim_period():
    entries = [
        *(
            entry(period=period)
            for period in ("20240215", "202312", "202312", "202413")
        ),
        entry(unit=None),
    ]
    return {"data_values": entries}, [
        ("20240215", FEBRUARY, date(2024, 2, 29), "2024", "02", "2024-02", "2024-Q1"),
        ("202312", DECEMBER, date(2023, 12, 31), "2023", "12", "2023-12", "2023-Q4"),
        ("202413", *[None] * 6),
    ]


@example
def dim_program():
    rows = [
        ("p", "Eyes", "Nowhere", ["b", None, "a", "b"]),
        ("q", None, "C", []),
        ("r", "Ears", None, None),
    ]
    return {"health_programs": [program(*row) for row in rows]}, rows


@example
def incremental_fact_load():
    early = {"received_on": date(2024, 9, 30)}
    late = {"received_on": date(2024, 10, 1)}
    entries = [
        entry("2", **early),
        entry("3", "202402"),
        entry("3", "202402", **late),
        entry(None, "junk", **late),
    ]
    expected = [
        ("2024-01", "unchanged", 1, 1, 2.0),
        ("2024-02", "changed", 1, 2, 6.0),
        (None, "new", 0, 1, None),
    ]
    return {"data_values": entries}, expected


@example
def load_delivered_months():
    existing_entries = [entry("1"), entry("2", "202402"), entry("4", "junk")]
    export = build_value_export(
        [
            entry(unit=None),
            entry("8", "20240215"),
            entry(None, "202403"),
            entry("16", "2024Q1"),
        ]
    )
    return {
        "data_values": existing_entries,
        "value_files": build_archive((APRIL, export)),
    }, [
        ("2024-01", "kept", 1, 1, 1.0),
        ("2024-02", "replaced", 1, 2, 10.0),
        ("2024-03", "new", 0, 1, None),
        (None, "replaced", 1, 2, 20.0),
    ]


@example
def refresh_fact_metadata():
    current_metadata = {
        "data_elements": [element("visits", "TEXT")],
        "org_units": UNITS + build_unit_tree("/c/r/d/f3"),
    }
    return build_small_archives() | current_metadata | {
        "data_values": [entry("2"), entry("5", "202402", "f3")]
    }, [
        ("Eye Care", "2024-01", 1, 1, 0, 0, 2.0, None),
        ("Eye Care", "2024-02", 0, 1, 0, 0, None, None),
        (None, "2024-02", 1, 0, 1, 0, 5.0, None),
    ]


@example
def publish_program_analytics():
    return {"data_values": build_monthly_entries([4, 0, 2])}, [
        ("mom_change", 3, 1, 100.0),
        ("rolling_average", 3, 3, 4.0 + 2 + 2),
        ("country_reporting_rate", 3, 3, 300.0),
        ("top_underreporting", 1, 1, 1.0),
    ]


@example
def publish_cross_country_reports():
    return {
        "data_values": [*build_monthly_entries([1, 2, 4]), entry("8", unit="gone")]
    }, [
        ("service_volumes", 2, 15.0),
        ("country_completeness", 4, 3 * 50.0),
        ("coverage_matrix", 1, 2.0),
        ("low_completeness_countries", 1, 3.0),
    ]


@example
def unresolved_uid_worklist():
    entries = [
        entry(unit="gone", combo_uid=None, received_on=MARCH),
        *[entry(combo_uid=None, received_on=APRIL)] * 2,
    ]
    name_history = [(DECEMBER, "A"), (JANUARY, None), (JANUARY, "b"), (JANUARY, "Z")]
    pages = build_archive(
        *(
            (snapshot_date, build_unit_export([unit("gone", name=name)]))
            for snapshot_date, name in name_history
        )
    )
    expected = [
        ("unit", "gone", 1, 1, MARCH, MARCH, JANUARY, "Z"),
        ("combo", None, 3, 2, MARCH, APRIL, None, None),
    ]
    return {"data_values": entries, "org_unit_files": pages}, expected


@example
def org_unit_history():
    snapshots = [
        (JANUARY, [unit("a", name="Draft"), unit("b"), unit(None)]),
        (JANUARY, [unit("a", name="A")]),
        (FEBRUARY, [unit("a", name="A", code="new")]),
        (APRIL, [unit("a", name="Renamed"), unit("b")]),
    ]
    pages = build_archive(
        *(
            (snapshot_date, build_unit_export(units))
            for snapshot_date, units in snapshots
        ),
        (MARCH, "{"),
    )
    return {"org_unit_files": pages}, [
        ("a", JANUARY, APRIL, False, "A", None, None, None),
        ("a", APRIL, None, True, "Renamed", None, None, None),
        ("b", JANUARY, FEBRUARY, False, None, None, None, None),
        ("b", APRIL, None, True, None, None, None, None),
    ]


@example
def org_ancestor_closure():
    units = [
        unit("a", parent="b"),
        unit("b", parent="a"),
        unit("c", parent="a"),
        *[unit("d", parent="gone")] * 2,
    ]
    ancestor_rows = [("a", "b", 1), ("b", "a", 1), ("c", "a", 1), ("c", "b", 2)]
    return {"org_units": units}, ancestor_rows + [(uid, uid, 0) for uid in "abcd"]


@example
def org_path_audit():
    units = [
        *build_unit_tree("/c", "/gone/o", "/gone/o/p"),
        unit("a", None, 9, "c"),
        unit("b", "/c/a/b", None, "a"),
    ]
    return {"org_units": [*units, unit("l", parent="l"), unit("m", parent="l")]}, [
        ("c", "/c", 1, "ok"),
        ("a", "/c/a", 2, "path_differs"),
        ("b", "/c/a/b", 3, "level_differs"),
        *((uid, None, None, "orphan") for uid in "op"),
        *((uid, None, None, "loop") for uid in "lm"),
    ]


@example
def monthly_series():
    entries = [entry("2"), entry("2"), entry("3", "20240115"), entry("9", unit="gone")]
    entries += [
        entry("10", element="share"),
        entry("15", element="share", combo_uid=None),
    ]
    entries += [entry("7", unit="f2"), entry(None, unit="f2", **LATER_UPDATE)]
    return {"data_values": entries}, [
        ("f1", "visits", JANUARY, 2, 5.0, True),
        ("f1", "share", JANUARY, 2, 12.5, False),
    ]


@example
def district_monthly_change():
    entries = [
        *build_monthly_entries([4, *[None] * 10, 0, 5, 3]),
        entry("1", unit="f2"),
        entry("9", unit="r"),
        entry(element="share"),
    ]
    return {"data_values": entries}, [
        ("d", "visits", date(2023, 1, 1), 1, 4.0, None, None, None, None),
        ("d", "visits", DECEMBER, 1, 0.0, None, None, None, None),
        ("d", "visits", JANUARY, 2, 6.0, 0.0, 4.0, None, 50.0),
        ("d", "visits", FEBRUARY, 1, 3.0, 6.0, None, -50.0, None),
    ]


@example
def fill_series_gaps():
    monthly_rows = [
        (NOVEMBER, 9.0, False),
        (DECEMBER, 6.0, True),
        (JANUARY, 3.0, True),
        (FEBRUARY, 0.0, False),
    ]
    return {"data_values": [entry("9", "202311"), entry("0", "202402")]}, [
        ("f1", "visits", *row) for row in monthly_rows
    ]


@example
def series_trends():
    entries = (
        build_monthly_entries([None, 5, None, *range(9, 31, 2)])
        + build_monthly_entries([7] * 12, unit="f2")
        + build_monthly_entries([1] * 11, unit="d")
    )
    entries += build_monthly_entries([0] * 6 + [1] * 6, unit="r")
    return {"data_values": entries}, [
        ("f1", "visits", 12, 2.0, 5.0, 1.0),
        ("f2", "visits", 12, 0.0, 7.0, None),
        ("r", "visits", 12, 18 / 143, 0.5 - 5.5 * 18 / 143, 18**2 / (143 * 3)),
    ]


@example
def robust_outliers():
    entries = build_monthly_entries(
        [0, 9, 9, 9, 9, 9, 11, 11, 11, 11, 15, 16]
    ) + build_monthly_entries([5] * 11 + [500], unit="f2")
    return {"data_values": entries}, [
        ("f1", "visits", date(2023, 1, 1), 0.0, 10.0, 1.0, -6.745),
        ("f1", "visits", DECEMBER, 16.0, 10.0, 1.0, 4.047),
    ]


@example
def repeated_value_runs():
    entries = build_monthly_entries([0, 0, 0, 0, 1, 1, 7, 7, 7, None, 7, 7, 7, 7]) * 2
    return {"data_values": entries}, [("f1", "visits", NOVEMBER, FEBRUARY, 4, 7.0)]


@example
def indicator_correlation():
    entries = build_monthly_entries([*range(12), 99]) + build_monthly_entries(
        [0] * 6 + [1] * 6, element="tests"
    )
    entries += build_monthly_entries([None, *[3] * 12], element="packs")
    tables = {
        "data_values": entries,
        "data_elements": [element(uid) for uid in ("visits", "tests", "packs")],
    }
    return tables, [
        ("C", "tests", "visits", 12, 18 / (143 * 3) ** 0.5),
        ("C", "packs", "visits", 12, None),
    ]


@example
def validation_rule_violations():
    comparisons = ["<", "<=", "=", "!=", ">=", ">", "=<", None]
    rules = [
        {
            "rule_id": rule_id,
            "left_element_uid": "share",
            "comparison": comparison,
            "right_element_uid": "visits",
        }
        for rule_id, comparison in enumerate(comparisons)
    ]
    entries = [
        entry("0"),
        entry("0.0000009", element="share"),
        entry("5", unit="d", element="share"),
    ]
    entries += [entry("0", unit="f2"), entry("0.000001", unit="f2", element="share")]
    violations = [("f1", 9e-7, [0, 3, 5]), ("f2", 1e-6, [0, 1, 2])]
    expected = [
        (rule_id, uid, JANUARY, None, left, comparisons[rule_id], 0.0)
        for uid, left, rule_ids in violations
        for rule_id in rule_ids
    ]
    return {"data_values": entries * 2, "validation_rules": rules}, expected


@example
def facility_peer_benchmark():
    clinics = [
        row | {"unit_groups": [{"uid": "g"}]}
        for row in build_unit_tree(*(f"/c/r/d/f{n}" for n in (1, 2, 3, 4)), "/c/r/d")
    ]
    clinics[0]["unit_groups"] = [
        {"uid": "g"},
        {"uid": "g", "title": "Again"},
        {"uid": "G"},
        {},
        None,
    ]
    values_by_unit = {"f1": [0, None, 4], "f2": [2], "f3": [5], "f4": [9], "d": [50]}
    entries = [
        row
        for uid, values in values_by_unit.items()
        for row in build_monthly_entries(values, unit=uid)
    ]
    peers = [("f1", 2.0, 25.0), ("f2", 2.0, 25.0), ("f3", 5.0, 62.5), ("f4", 9.0, 87.5)]
    return {"data_values": entries, "org_units": build_unit_tree("/c") + clinics * 2}, [
        *(
            (uid, "g", "visits", "2023", "C", mean, 4, 3.5, percentile)
            for uid, mean, percentile in peers
        ),
        ("f1", "G", "visits", "2023", "C", 2.0, 1, 2.0, 50.0),
    ]


@example
def write_value_exports():
    special_chars = ' "é\U0001f600"\n'
    entries = [
        entry("9"),
        entry(special_chars, last_updated="2024-03-01T01:00:00.000001+02:00"),
        entry(None, unit="lost"),
    ]
    entries += [
        entry(period="junk"),
        entry(combo_uid=None),
        entry(unit="gone"),
        entry(element="gone"),
    ]
    return {"data_values": entries * 2, "org_units": [*UNITS, unit("lost")]}, [
        (
            "visits",
            "202401",
            "f1",
            "all",
            None,
            special_chars,
            datetime(2024, 2, 29, 23, 0, 0, 1),
            "C",
            "2024-01",
        ),
        (
            "visits",
            "202401",
            "lost",
            "all",
            None,
            None,
            datetime(2024, 2, 5, 10),
            None,
            "2024-01",
        ),
    ]


@example
def clean_service_volumes():
    entries = [
        entry("9"),
        *[entry("2", **LATER_UPDATE)] * 2,
        entry("4", "202403"),
        entry("50", element="share"),
    ]
    return {"data_values": [*entries, entry("1", unit="gone")]}, [
        ("Eye Care", "2024-Q1", 6.0),
        (None, "2024-Q1", 1.0),
    ]


@example
def hierarchy_rollup():
    rates = [("10", "202401", "f1"), ("20", "202403", "f1"), ("60", "202401", "d")]
    tables = {
        "data_values": [entry(*rate, "share") for rate in rates],
        "org_units": build_unit_tree("/x/d", "/x/d/f1"),
    }
    nodes = [
        ("f1", "F1", 3, 1, 2, 15.0),
        ("d", "D", 2, 2, 3, 30.0),
        ("x", None, None, 2, 3, 30.0),
    ]
    return tables, [(uid, "share", "2024-Q1", *fields) for uid, *fields in nodes]


@example
def historic_district_volumes():
    pages = build_archive(
        (JANUARY, build_unit_export(build_unit_tree("/c/r/old/f1"))),
        (MARCH, build_unit_export(UNITS)),
    )
    entries = [
        entry("1", "202312"),
        entry("2", "202401"),
        entry("4", "202402"),
        entry("8", "202403"),
    ]
    expected = [
        (None, "2023-Q4", 1, 1.0, 1),
        ("old", "2024-Q1", 2, 6.0, 2),
        ("d", "2024-Q1", 1, 8.0, 0),
    ]
    return {"data_values": entries, "org_unit_files": pages}, expected


@example
def disaggregation_shares():
    return {
        "data_values": [
            entry("3"),
            entry("3"),
            entry("1", combo_uid=None),
            entry("0", unit="gone"),
        ]
    }, [
        ("C", "visits", "2024-Q1", "all", "default", 1, 3.0, 75.0),
        ("C", "visits", "2024-Q1", None, None, 1, 1.0, 25.0),
        (None, "visits", "2024-Q1", "all", "default", 1, 0.0, None),
    ]


@example
def duplicate_impact():
    entries = [
        entry("5"),
        entry("5"),
        entry("4", **LATER_UPDATE),
        entry("7", "junk", "gone"),
        entry(None, "junk", "gone", **LATER_UPDATE),
    ]
    return {"data_values": entries}, [
        ("C", JANUARY, 3, 1, 1, 1, 14.0, 4.0, 3.5),
        (None, None, 2, 1, 0, 1, 7.0, 0.0, None),
    ]


@example
def volumes_as_reported():
    entries = [
        entry("9", received_on=date(2024, 3, 31)),
        entry("2", received_on=APRIL, **LATER_UPDATE),
    ]
    entries += [entry(None, unit="f2", received_on=date(2025, 1, 1))]
    as_of_totals = [(30, 0, 0.0), (60, 1, 9.0), (90, 1, 2.0), (180, 1, 2.0)]
    return {"data_values": entries}, [
        ("C", JANUARY, *fields, 2, 2.0) for fields in as_of_totals
    ]


@example
def country_completeness():
    entries = [entry(), *[entry(unit="f2")] * 6, entry(unit="gone", period="junk")]
    tables = {
        "data_values": entries,
        "health_programs": [program("p", "Eyes", "C", ["visits", "tests", "share"])],
    }
    return tables, [("C", "202401", 116.7), (None, "junk", None)]


@example
def underreporting_by_month():
    entries = [
        *build_monthly_entries([0, None, 0]),
        entry("3", "202303"),
        *build_monthly_entries([None, 0, 0], unit="f2"),
        entry("1", "202303", "d"),
    ]
    ranks = [("f1", "F1", 1, 1, 1), ("f2", "F2", 0, 2, 1), ("d", "D", 0, 0, 3)]
    return {"data_values": entries}, [("Eye Care", *row) for row in ranks]


@example
def program_completeness():
    entries = [
        entry("0"),
        entry("0", combo_uid=None),
        entry("n/a", element="tests"),
        entry(unit="d"),
    ]
    return {"data_values": entries}, [
        ("f1", "eyes", JANUARY, 2, 1, ["tests"], 50.0),
        ("f2", "eyes", JANUARY, 2, 0, ["tests", "visits"], 0.0),
    ]


@example
def reporting_gaps():
    entries = [
        entry(None, "202312"),
        entry(None, "202403"),
        entry("1", "202311", "gone"),
        entry("1", "202404", "gone"),
    ]
    return {"data_values": entries}, [
        ("f1", NOVEMBER, NOVEMBER, 1, "before_first"),
        ("f1", JANUARY, FEBRUARY, 2, "between"),
        ("f1", APRIL, APRIL, 1, "ongoing"),
        ("f2", NOVEMBER, APRIL, 6, "never"),
    ]


@example
def program_coverage_audit():
    programs = [
        program("p", "A", "C", ["visits", "visits", None]),
        program("q", "B", "C", ["visits"]),
    ]
    entries = [entry(None), entry(), entry(element="gone"), entry(unit="gone")]
    return {
        "data_values": entries,
        "health_programs": [*programs, program("r", "A", "c", ["visits"])],
    }, [
        ("C", "visits", 2, 2, 1, "ok"),
        ("C", "gone", 0, 1, 1, "off_program"),
        ("c", "visits", 1, 0, 0, "never_reported"),
    ]


@example
def submitter_activity():
    entries = [
        entry(stored_by="Émile", last_updated="2024-03-31"),
        entry(stored_by=" ", last_updated=None),
    ]
    entries += [entry(unit="gone", stored_by=" ÉMILE", last_updated="2024-04-01")]
    return {"data_values": entries}, [
        ("émile", 2, 2, 2, 1, 60.5, datetime(2024, 4, 1)),
        (None, 1, 1, 1, 0, None, None),
    ]


@example
def quality_scorecard():
    entries = [
        entry("0", last_updated="2024-04-01"),
        entry(" ", combo_uid=None),
        entry("1", unit="gone", element="gone"),
    ]
    uid_by_level = {"district": "d", "region": "r", "country": "c"}
    return {"data_values": entries}, [
        *(
            (level, uid, "2024-Q1", 2, 1, 1, 1, 0, 0, 1, 0)
            for level, uid in uid_by_level.items()
        ),
        *((level, None, "2024-Q1", 1, 0, 0, 0, 1, 1, 0, 1) for level in uid_by_level),
        ("all", None, "2024-Q1", 3, 1, 1, 1, 1, 1, 1, 1),
    ]


@example
def value_loss_reasons():
    entries = [
        entry(raw_value)
        for raw_value in (None, "2147483647", "2147483648", "b", "b", "B", "B", "1.0")
    ]
    entries += [
        entry("100", element="share"),
        entry("100.1", element="share"),
        entry("", element="gone"),
    ]
    elements = [*SMALL_METADATA["data_elements"], element("remarks", "TEXT")]
    return {
        "data_values": [*entries, entry("7", element="remarks")],
        "data_elements": elements,
    }, [
        ("visits", "missing", 1, 0, None),
        ("visits", "ok", 1, 1, "2147483647"),
        ("visits", "overflow", 1, 1, "2147483648"),
        ("visits", "bad_format", 5, 3, "B"),
        ("share", "ok", 1, 1, "100"),
        ("share", "out_of_range", 1, 1, "100.1"),
        ("gone", "unknown_element", 1, 1, ""),
        ("remarks", "unsupported_type", 1, 1, "7"),
    ]


@example
def correction_history():
    entries = [
        entry("9", **LATER_UPDATE),
        entry("9", received_on=JANUARY, **LATER_UPDATE),
        entry("10", **LATER_UPDATE),
    ]
    entries += [entry("5", last_updated="junk"), *[entry(unit="f2")] * 2]
    observation_key = ("visits", "202401", "f1", "all", None)
    updated_at = datetime(2024, 3, 1)
    default_received_on = date(2024, 2, 5)
    return {"data_values": entries}, [
        (*observation_key, 1, None, "5", None, default_received_on, 1, False),
        (*observation_key, 2, updated_at, "10", "5", default_received_on, 1, False),
        (*observation_key, 3, updated_at, "9", "10", JANUARY, 2, True),
    ]


@example
def approx_lag_percentiles():
    timestamps = (
        ["2024-01-30"] * 3
        + ["2024-02-02"] * 4
        + ["2024-03-31"] * 3
        + ["2024-04-01", None]
    )
    return {"data_values": [entry(last_updated=ts) for ts in timestamps]}, [
        ("C", "2024-Q1", 11, 1, 2, 60, 61)
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, because a single job on a few rows leaves most cores idle."""
    jobs = discover_jobs()
    data_dir = tmp_path_factory.mktemp("examples")

    def run_job(name: str) -> list[tuple]:
        tables, _ = EXAMPLES[name]()
        return collect_sorted_rows(
            jobs[name](spark, write_tables(data_dir / name, **SMALL_METADATA | tables))
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    _, expected = EXAMPLES[name]()
    assert_rows_equal(results[name].result(), expected)
