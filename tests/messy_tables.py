"""Small input tables covering a wide range of edge cases and data quality issues.

All names, accounts and malformed files are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import element, program, build_unit_tree, unit

ELEMENTS = [
    *(
        element(uid)
        for uid in (
            "visits",
            "visits",
            "Visits",
            "tests",
            "packs",
            "é\U0001f600",
            "é！",
        )
    ),
    element("share", "PERCENTAGE", "AVERAGE"),
    element("litres", "NUMBER"),
    element("working", "BOOLEAN"),
    element("stock", "NUMBER", None),
    element("remarks", "TEXT", "NONE"),
    element("untyped", None) | {"element_name": None},
    element("unused"),
]
COMBOS = [
    {"combo_uid": "all", "combo_name": "default"},
    {"combo_uid": "all", "combo_name": "default"},
    {"combo_uid": "first", "combo_name": "default"},
    {"combo_uid": "return", "combo_name": None},
]
UNITS = [
    unit("c1", "/c1", 1, name="St. Île `A`"),
    unit("c1", "/c1", 1, name="St. Île `A`"),
    unit("c2", "/c2", 1, name="Norland"),
    unit("c3", "/c3", 1, name="NORLAND"),
    unit("c4", "/c4", 1, name="null"),
    unit("c5", "/c5", 1),
    *build_unit_tree(
        "/c1/r1",
        "/c1/r1/d1",
        "/c1/r1/d1/f1",
        "/c1/r1/d1/f1",
        "/c1/r1/d1/f2",
        "/c1/r1/d1/f1/o1",
    ),
    *build_unit_tree(
        "/c1/r1/d1/f1/o1/o2",
        "/c1/r1/d1/silent",
        "/c2/r2",
        "/c2/r2/d2/f3",
        "/c2/r2/d2/f4",
        "/c3/gone/d3/f5",
    ),
    *build_unit_tree("/c4/r4/d4/f6", "/c5/r5/d5/f7"),
    unit("d2", "/c2/r2/d2", 3, "r2", "D1"),
    unit("pathless", None, 4, "d1", "Pathless"),
    unit("levelless", "/c1/r1/d1/levelless", None, "d1"),
    unit("stale", "/c1/r1/d1/stale", 4, "d2", "Stale"),
    unit("doubled", "c2//r2/r2/doubled/", 4, "r2", "Doubled"),
    unit("", "/c2/r2/d2/", 4, "d2", ""),
    unit("ring1", "/c1/ring1", 2, "ring2"),
    unit("ring2", "/c1/ring2", 2, "ring1"),
    unit("below_ring", "/c1/ring1/below_ring", 4, "ring1"),
    unit("selfish", "/selfish", 1, "selfish"),
]
PROGRAMS = [
    program(
        "p1", "Eye Care", "St. Île `A`", ["visits", "visits", "tests", "share", None]
    ),
    program("p2", "Skin/Ear=50% é", "St. Île `A`", ["tests", "litres", "retired"]),
    program("p3", "", "Norland", ["visits", "working"]),
    program("p4", None, "Norland", ["packs"]),
    program(
        "p5",
        "007",
        "Norland",
        ["tests", "litres", "unused", "remarks", *(f"planned{n}" for n in range(6))],
    ),
    program("p6", "Eye Care", "NORLAND", [None]),
    program("p7", "Eye Care", "null", []),
    program("p8", "Eye Care", None, ["visits"]),
    program("p9", "Eye Care", "Nowhere", None),
]
RULES = [
    {
        "rule_id": rule_id,
        "left_element_uid": left,
        "comparison": comparison,
        "right_element_uid": right,
    }
    for rule_id, (left, comparison, right) in enumerate(
        product(
            ["visits", "share", "visits ", None],
            ["<", "<=", "=", "!=", ">=", ">", "≤", None],
            ["visits", "litres"],
        )
    )
]
GROUP_LISTS = [
    [{"uid": "clinic"}, {"uid": "clinic"}, {"uid": "rural"}],
    [{"uid": "clinic"}, {}, None],
    None,
]

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "\t",
    "n/a",
    "007",
    "1.0",
    ".5",
    "5.",
    "+5",
    "1e3",
    "TRUE",
    "True",
    "false",
    "-0",
    "0.0",
]
EDGE_CASE_VALUES += [
    "-1.255",
    "0.285",
    "150",
    "2147483648",
    "0" * 15 + "7",
    "7\n",
    " 7",
    "４２",
    "١٢",
    "NaN",
    "0",
    "0",
    "0",
]
EDGE_CASE_PERIODS = [
    "20230215",
    "202302 ",
    "202313",
    "2023Q1",
    "2023W6",
    "2023-03",
    "20231",
    "",
    "000001",
    "２０２３01",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "31/12/2023 09:15",
    "0000-00-00T00:00:00.000",
    "2023-02-30T10:00:00",
]
INVALID_TIMESTAMPS += ["2023", "10:30"]
TIMESTAMP_FORMATS = ["%Y-%m-%dT%H:%M:%S.000"] * 6 + [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%dT%H:%MZ",
]
TIMESTAMP_FORMATS += [
    "%Y-%m-%dT%H:%M:%S.000001Z",
    "%Y-%m-%dT%H:%M:%S+13:00",
    "%Y-%m-%d %H:%M:%S.5-0930",
]
ACCOUNTS = [
    "import",
    "import",
    "IMPORT",
    " Import ",
    "émile",
    "ÉMILE",
    "emile",
    "\temile",
    "  ",
    None,
]
# Maps each entry column to its JSON field name.
ENTRY_FIELDS = {
    "element_uid": "dataElement",
    "period_code": "period",
    "unit_uid": "orgUnit",
    "combo_uid": "categoryOptionCombo",
    "attribute_uid": "attributeOptionCombo",
    "raw_value": "value",
    "stored_by": "storedBy",
    "created": "created",
    "last_updated": "lastUpdated",
    "comment_text": "comment",
    "followup": "followup",
}


def build_value_export(entries: list[dict], **json_kwargs) -> str:
    """Serialize entries as a JSON data value export."""
    records = [
        {field: row[column] for column, field in ENTRY_FIELDS.items() if column in row}
        for row in entries
    ]
    return json.dumps({"date": "2025-01-01", "dataValues": records}, **json_kwargs)


def build_metadata_export(elements: list[dict], combos: list[dict]) -> str:
    groups = [None, [], [{"id": "g", "name": "Group"}, {"id": "h"}, None]]
    element_records = [
        {
            "id": row["element_uid"],
            "name": row["element_name"],
            "valueType": row["value_type"],
            "aggregationType": row["aggregation_type"],
            "zeroIsSignificant": row["value_type"] != "TEXT",
            "categoryCombo": (
                {"id": "k", "name": "Kind"} if row["aggregation_type"] else None
            ),
            "dataElementGroups": groups[len(row["element_name"] or "") % 3],
        }
        for row in elements
    ]
    combo_records = [
        {"id": row["combo_uid"], "name": row["combo_name"]} for row in combos
    ]
    return json.dumps(
        {"dataElements": element_records, "categoryOptionCombos": combo_records},
        indent=2,
    )


def build_program_export(programs: list[dict]) -> str:
    fields = {
        "program_uid": "id",
        "health_area": "healthArea",
        "country": "country",
        "element_uids": "dataElements",
    }
    return json.dumps(
        {
            "programs": [
                {field: row[column] for column, field in fields.items()}
                for row in programs
            ]
        }
    )


def build_unit_export(units: list[dict]) -> str:
    records = [
        {
            "id": row["unit_uid"],
            "name": row["unit_name"],
            "code": row["unit_code"],
            "level": row["unit_level"],
            "path": row["unit_path"],
            "parent": row["parent_unit"] and {"id": row["parent_unit"]["uid"]},
            "groups": [{"name": "Clinic"}] if row["unit_level"] == 4 else None,
        }
        for row in units
    ]
    return json.dumps({"organisationUnits": records}, ensure_ascii=False)


def _generate_entries(rng: random.Random, months: range) -> list[dict]:
    def inject_edge_case(edge_cases: list, default, probability: float):
        return rng.choice(edge_cases) if rng.random() < probability else default

    unit_uids = [
        "f1",
        "f2",
        "f3",
        "f4",
        "f5",
        "f6",
        "f7",
        "o2",
        "d1",
        "pathless",
        "levelless",
        "stale",
        "doubled",
        "",
    ]
    element_uids = sorted({row["element_uid"] for row in ELEMENTS} - {"unused"})
    rows = []
    for unit_index, unit_uid in enumerate(unit_uids):
        for month in months[unit_index // 2 : len(months) - unit_index % 5]:
            if rng.random() < 0.12:
                continue
            period_start = datetime(2023 + month // 12, month % 12 + 1, 1)
            created_at = period_start + timedelta(
                days=rng.choice([20, 35, 35, 40, 88, 89, 90, 91, 92, 150]), hours=22
            )
            for element_uid in rng.sample(
                element_uids, rng.randint(6, len(element_uids))
            ):
                updated_at = created_at + timedelta(
                    minutes=rng.choice([0, 10, 30, 60, 91, 121, 180, 40_000])
                )
                value = (
                    17
                    if (unit_uid, element_uid) == ("f2", "packs")
                    else rng.randint(20, 40) * inject_edge_case([10], 1, 0.04)
                )
                row = {
                    "element_uid": inject_edge_case(
                        [None, "", "retired", "visits "], element_uid, 0.04
                    ),
                    "period_code": inject_edge_case(
                        EDGE_CASE_PERIODS, f"{period_start:%Y%m}", 0.04
                    ),
                    "unit_uid": inject_edge_case(
                        [None, "F1", "closed"], unit_uid, 0.04
                    ),
                    "combo_uid": inject_edge_case(
                        [None, "", "first", "return", "lost"], "all", 0.15
                    ),
                    "attribute_uid": inject_edge_case([None, "team"], "default", 0.1),
                    "raw_value": inject_edge_case(
                        EDGE_CASE_VALUES,
                        "true" if element_uid == "working" else str(value),
                        0.15,
                    ),
                    "stored_by": rng.choice(ACCOUNTS),
                    "created": inject_edge_case(
                        [None], f"{created_at:%Y-%m-%dT%H:%M:%S.000}", 0.1
                    ),
                    "last_updated": inject_edge_case(
                        INVALID_TIMESTAMPS,
                        updated_at.strftime(rng.choice(TIMESTAMP_FORMATS)),
                        0.05,
                    ),
                    "comment_text": inject_edge_case(
                        ['said "fine"\nthen left \U0001f600'], None, 0.05
                    ),
                    "followup": inject_edge_case([None, True], False, 0.1),
                    "received_on": updated_at.date(),
                }
                rows.append(row)
                while rng.random() < 0.25:
                    revised_at = updated_at + timedelta(days=rng.choice([-3, 0, 0, 9]))
                    changes = [
                        {},
                        {"raw_value": rng.choice([None, "0", "25", "9", "310"])},
                        {
                            "raw_value": rng.choice([None, "33"]),
                            "last_updated": f"{revised_at:%Y-%m-%dT%H:%M:%S}",
                        },
                        {"combo_uid": "first"},
                    ]
                    received_on = row["received_on"] + timedelta(
                        days=rng.choice([0, 7, 45, 300])
                    )
                    rows.append(
                        row | rng.choice(changes) | {"received_on": received_on}
                    )
    rng.shuffle(rows)
    return rows


def _generate_value_files(
    rng: random.Random, existing_entries: list[dict]
) -> list[dict]:
    corrections = [
        row | {"raw_value": rng.choice(["1", "99", None])}
        for row in existing_entries[:60]
    ]
    entries = (
        _generate_entries(rng, range(18, 28))[:500]
        + existing_entries[60:90]
        + corrections
    )
    export_rows = [
        row | {"followup": rng.choice(["true", "false", "TRUE", "1", True, None])}
        for row in entries
    ]
    payloads = [
        build_value_export(
            export_rows[start : start + 60],
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        for start in range(0, len(export_rows), 60)
    ]
    payloads += [
        payloads[0],
        payloads[0],
        payloads[1][:-2],
        payloads[1][:500],
        None,
        None,
        "",
        "",
        "<html>502</html>",
        "null",
        "7",
    ]
    payloads += [
        f"[{payloads[2]}]",
        f"{payloads[2]} x",
        payloads[2] * 2,
        "{}",
        '{"dataValues": null}',
        '{"dataValues": []}',
    ]
    payloads += [
        '{"dataValues": [null, {}, {"period": "202401", "device": {"id": [1]}}]}',
        f"\n {payloads[3]}\r\n",
    ]
    rng.shuffle(payloads)
    return [
        {
            "file_id": 900 - n,
            "file_name": "a.json",
            "received_on": date(2025, 2, 1 + n % 9),
            "json_text": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def _build_snapshot_files(snapshots: list[tuple[date, str | None]]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": "export.json",
            "snapshot_date": snapshot_date,
            "json_text": payload,
        }
        for file_id, (snapshot_date, payload) in enumerate(snapshots)
    ]


def _build_archives() -> dict[str, list[dict]]:
    first_date, second_date, third_date, last_valid_date, corrupt_date = (
        date(2023, 3, 1),
        date(2023, 7, 15),
        *(date(2024, m, 1) for m in (1, 6, 9)),
    )
    null_uid_element = element("x") | {"element_uid": None}
    old_elements = [
        *ELEMENTS[3:],
        element("visits", "NUMBER"),
        element("retired"),
        null_uid_element,
    ]
    duplicate_elements = [
        element("tests") | {"element_name": "Tests (draft)"},
        element("retired") | {"element_name": None},
    ]
    old_programs = [
        *PROGRAMS[1:],
        program("p1", "Vision", "St. Île `A`", ["visits"]),
        PROGRAMS[1],
    ]
    units_without_f2 = [row for row in UNITS if row["unit_uid"] != "f2"]
    moved_units = build_unit_tree("/c2/r2/d2/f1", "/c1/r1/d1/closed")
    draft_units = [
        unit("r1", "/c1/r1", 2, "c1", "R1 (draft)"),
        unit("f3", "/c1/r1/d1/f3", 5, "d1", "F3"),
        unit(None),
    ]
    metadata_snapshots = [
        (
            first_date,
            build_metadata_export(
                ELEMENTS[:4], COMBOS + [{"combo_uid": "lost", "combo_name": "Lost"}]
            ),
        ),
        (first_date, build_program_export(PROGRAMS)),
        (
            third_date,
            build_metadata_export([], [COMBOS[0], COMBOS[2] | {"combo_name": "First"}]),
        ),
        (third_date, build_program_export(old_programs)),
        (last_valid_date, build_metadata_export(old_elements + duplicate_elements, [])),
        (corrupt_date, build_metadata_export(ELEMENTS, COMBOS)[:-40]),
        (corrupt_date, None),
    ]
    unit_snapshots = [
        (first_date, build_unit_export(UNITS[:15])),
        (first_date, build_unit_export(UNITS[12:] + moved_units)),
        (second_date, build_unit_export(units_without_f2 + moved_units)),
        (third_date, build_unit_export([row | {"unit_code": "new"} for row in UNITS])),
        (last_valid_date, build_unit_export(draft_units + UNITS[:12])),
        (
            last_valid_date,
            build_unit_export(UNITS[10:-2] + draft_units[1:] + moved_units[1:]),
        ),
        (corrupt_date, build_unit_export(UNITS)[:300]),
    ]
    return {
        "metadata_files": _build_snapshot_files(metadata_snapshots),
        "org_unit_files": _build_snapshot_files(unit_snapshots),
    }


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by name, with a few thousand data value entries."""
    rng = random.Random(seed)
    entries = _generate_entries(rng, range(24))
    return {
        "data_values": entries,
        "data_elements": ELEMENTS,
        "option_combos": COMBOS,
        "org_units": [
            row | {"unit_groups": GROUP_LISTS[sum(row["unit_uid"].encode()) % 4 % 3]}
            for row in UNITS
        ],
        "validation_rules": RULES,
        "health_programs": PROGRAMS,
        "value_files": _generate_value_files(rng, entries),
        **_build_archives(),
    }
