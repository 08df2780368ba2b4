"""Tree walks and duplicate groups against brute force, on chains far deeper than any real registry."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq

from tallyward.definitions import load_sql_definition
from tallyward.operators.graph import connected_components
from tallyward.plans import metadata
from tests.support import assert_matches_sql, assert_rows_equal, create_df, unit


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, letter in enumerate(left, 1):
        above, costs = costs, [row]
        for column, other in enumerate(right, 1):
            costs.append(
                min(
                    above[column] + 1,
                    costs[-1] + 1,
                    above[column - 1] + (letter != other),
                )
            )
    return costs[-1]


def are_linked(one: dict, other: dict) -> bool:
    if one["unit_code"] and one["unit_code"] == other["unit_code"]:
        return True
    parents = [(row["parent_unit"] or {}).get("uid") for row in (one, other)]
    names = [
        re.sub(" +", " ", row["unit_name"] or "").strip(" ").lower()
        for row in (one, other)
    ]
    return (
        parents[0] is not None
        and parents[0] == parents[1]
        and all(names)
        and edit_distance(*names) <= 1
    )


def brute_force_groups(folder: str) -> list[tuple]:
    units = pq.read_table(f"{folder}/org_units.parquet").to_pylist()
    facilities = {row["unit_uid"]: row for row in units if row["unit_level"] == 4}
    groups = {uid: {uid} for uid in facilities}
    for one, other in combinations(facilities, 2):
        if are_linked(facilities[one], facilities[other]):
            merged = groups[one] | groups[other]
            groups |= dict.fromkeys(merged, merged)
    return [
        (uid, min(group), len(group)) for uid, group in groups.items() if len(group) > 1
    ]


def test_walks_handle_long_chains_orphans_and_loops(spark, make_tables):
    def chain(prefix: str, length: int, top: str | None) -> list[dict]:
        return [
            unit(f"{prefix}{n}", parent=f"{prefix}{n - 1}" if n else top)
            for n in range(length)
        ]

    units = (
        chain("rooted", 35, None)
        + chain("orphan", 18, "gone")
        + chain("ring", 11, "ring10")
    )
    tables = make_tables(
        org_units=units
        + chain("tail", 9, "ring3")
        + chain("self", 2, "self0")
        + units[:5]
    )
    for job in (metadata.org_ancestor_closure, metadata.org_path_audit):
        assert_matches_sql(
            job(spark, tables.folder), load_sql_definition(job.__name__), tables.folder
        )


def test_components_span_long_paths_and_stars(spark):
    path = random.Random(5).sample(range(100, 140), 40)
    links = [
        *zip(path, path[1:]),
        *((9, leaf) for leaf in range(1, 9)),
        (20, 21),
        (21, 20),
        (30, 30),
    ]
    expected = (
        [(node, 100) for node in path]
        + [(node, 1) for node in range(1, 10)]
        + [(20, 20), (21, 20)]
    )
    assert_rows_equal(
        connected_components(create_df(spark, "a INT, b INT", links)), expected
    )


def test_duplicate_groups_match_brute_force_on_crowded_names(spark, make_tables):
    chance = random.Random(11)
    units = [
        unit(
            f"u{n}",
            level=chance.choice([4, 4, 4, 4, 3, None]),
            parent=chance.choice([None, "", *"pqrstuvw"]),
            name=(
                "".join(chance.choices("abAé\U0001f3e5  ", k=chance.randint(0, 6)))
                if n % 20
                else None
            ),
            code=chance.choice([None] * 8 + ["", chance.choice("pqxyzPQXYZ")]),
        )
        for n in range(300)
    ]
    swapped = [
        unit("s1", None, 4, "z", "abc"),
        unit("s2", None, 4, "z", "bac"),
        unit("s3", None, 4, "z", "bca"),
    ]
    tables = make_tables(org_units=units + units[:30] + swapped)
    assert_rows_equal(
        metadata.duplicate_facility_groups(spark, tables.folder),
        brute_force_groups(tables.folder),
    )


def test_duplicate_groups_match_brute_force_on_the_sample(spark, sample_dir):
    expected = brute_force_groups(sample_dir)
    assert expected
    assert_rows_equal(metadata.duplicate_facility_groups(spark, sample_dir), expected)
