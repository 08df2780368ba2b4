"""Audit the unit registry by traversing parent links to any depth and detecting duplicate registrations.

Traversals use pointer doubling, so a chain of n links takes about log2(n) joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    reverse,
    size,
    split,
    transform,
    xxhash64,
)

from tallyward.functions import text
from tallyward.functions.arrays import bind_once, prefix_scan
from tallyward.operators import hierarchy
from tallyward.operators.graph import connected_components
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage


def build_ancestor_closure(units: DataFrame) -> DataFrame:
    """Build a closure table pairing each unit with itself and every registered ancestor, with the shortest distance."""
    nodes = units.selectExpr("unit_uid AS ancestor_uid").distinct()
    parents = units.selectExpr("unit_uid", "parent_unit.uid AS ancestor_uid").distinct()
    edges = skew_aware_join(
        parents.filter("unit_uid != ancestor_uid"), nodes, ["ancestor_uid"], "inner"
    )
    closure = stage(edges.selectExpr("unit_uid", "ancestor_uid", "1 AS distance"))
    max_distance = 1
    while not (frontier := closure.filter(col("distance") == max_distance)).isEmpty():
        next_hops = closure.selectExpr(
            "unit_uid AS via", "ancestor_uid", f"distance + {max_distance} AS distance"
        )
        extended = skew_aware_join(
            frontier.selectExpr("unit_uid", "ancestor_uid AS via"),
            next_hops,
            ["via"],
            "inner",
        )
        # Cycles revisit the same ancestors, but never at a shorter distance, so the frontier eventually empties.
        closure = stage(
            closure.unionByName(extended.drop("via").filter("unit_uid != ancestor_uid"))
            .groupBy("unit_uid", "ancestor_uid")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return closure.union(nodes.selectExpr("ancestor_uid", "ancestor_uid", "0"))


def _extend_ancestor_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by prepending the path of its `next_uid` ancestor."""
    ancestor_paths = paths.selectExpr(
        "unit_uid AS next_uid", "struct(next_uid, path, depth, outcome) AS ahead"
    )
    extended = skew_aware_join(
        paths.filter("outcome IS NULL"), ancestor_paths, ["next_uid"]
    ).selectExpr(
        "unit_uid",
        "registered",
        "ahead.next_uid AS next_uid",
        "concat(ahead.path, path) AS path",
        "ahead.depth + depth AS depth",
        "IF(ahead IS NULL, 'orphan', ahead.outcome) AS outcome",
    )
    return paths.filter("outcome IS NOT NULL").unionByName(extended)


def audit_unit_paths(units: DataFrame) -> DataFrame:
    """Rebuild each unit's path and level from its parent links and compare them with the registered values.

    A unit whose chain never reaches a root is marked `orphan` (unknown parent) or `loop` (in or below a cycle).
    """
    paths = stage(
        units.selectExpr(
            "unit_uid",
            "struct(unit_path, unit_level) AS registered",
            "parent_unit.uid AS next_uid",
            "concat('/', unit_uid) AS path",
            "1 AS depth",
            "IF(parent_unit.uid IS NULL, 'rooted', NULL) AS outcome",
        ).distinct()
    )
    # Each iteration resolves a path on every pending acyclic chain, so once progress stops the rest lead into cycles.
    previous_count = None
    unresolved_count = paths.filter("outcome IS NULL").count()
    while unresolved_count not in (0, previous_count):
        paths = stage(_extend_ancestor_paths(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("outcome IS NULL").count()
    return paths.selectExpr(
        "unit_uid",
        "IF(outcome = 'rooted', path, NULL) AS rebuilt_path",
        "IF(outcome = 'rooted', depth, NULL) AS rebuilt_level",
        """CASE
            WHEN outcome IS NULL THEN 'loop'
            WHEN outcome = 'orphan' THEN 'orphan'
            WHEN registered.unit_path IS DISTINCT FROM path THEN 'path_differs'
            WHEN registered.unit_level IS DISTINCT FROM depth THEN 'level_differs'
            ELSE 'ok' END AS audit_status""",
    )


def _compute_prefix_hashes(characters: Column) -> Column:
    """Compute a cumulative hash for every prefix of `characters`, starting with the empty prefix."""
    char_hashes = transform(
        characters, lambda character, index: xxhash64(character, index)
    )
    return prefix_scan(
        array_prepend(char_hashes, lit(0).cast("long")),
        lambda left, right: left.bitwiseXOR(right),
    )


def _build_name_blocking_keys(name: Column, scope: Column) -> Column:
    """Build blocking keys within `scope` by hashing each prefix/suffix pair that omits at most one character.

    Two names share such a pair if and only if their edit distance is at most one.
    """

    def hash_pairs(prefixes: Column, suffixes: Column) -> Column:
        split_keys = transform(
            prefixes,
            lambda prefix, index: xxhash64(scope, prefix, get(suffixes, index)),
        )
        deletion_keys = transform(
            prefixes,
            lambda prefix, index: xxhash64(scope, prefix, get(suffixes, index + 1)),
        )
        return concat(split_keys, F.slice(deletion_keys, 1, size(prefixes) - 1))

    characters = split(name, "")
    suffix_hashes = reverse(_compute_prefix_hashes(reverse(characters)))
    return bind_once(
        _compute_prefix_hashes(characters),
        lambda prefixes: bind_once(
            suffix_hashes, lambda suffixes: hash_pairs(prefixes, suffixes)
        ),
    )


def _link_to_min_unit(unit_keys: DataFrame) -> DataFrame:
    """Link each unit to the minimum `unit_uid` for each `key` it has, excluding self-links."""
    key_stats = unit_keys.groupBy("key").agg(
        F.min("unit_uid").alias("least_uid"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        unit_keys, stage(key_stats.filter("holders > 1")), ["key"], "inner"
    )
    return (
        edges.filter("unit_uid != least_uid").select("unit_uid", "least_uid").distinct()
    )


def find_duplicate_facility_groups(units: DataFrame) -> DataFrame:
    """Cluster facilities transitively by equal codes, or by names at most one edit apart under the same parent.

    Facilities that share a key all match each other, so linking each to the minimum uid is enough.
    Only those candidate pairs are verified against the actual names.
    """
    facilities = stage(
        hierarchy.facilities(units)
        .select(
            "unit_uid",
            "unit_code",
            "parent_unit.uid",
            text.normalize_unit_name("unit_name"),
        )
        .toDF("unit_uid", "unit_code", "parent_uid", "name")
        .distinct()
    )
    code_matches = _link_to_min_unit(
        facilities.filter("unit_code != ''").selectExpr("unit_uid", "unit_code AS key")
    )
    facility_names = facilities.drop("unit_code").dropna()
    blocking_keys = facility_names.select(
        "unit_uid",
        explode(_build_name_blocking_keys(col("name"), col("parent_uid"))).alias("key"),
    )
    candidates = stage(_link_to_min_unit(stage(blocking_keys)))
    representatives = facility_names.toDF("least_uid", "least_parent_uid", "least_name")
    name_pairs = skew_aware_join(
        skew_aware_join(candidates, facility_names, ["unit_uid"]),
        representatives,
        ["least_uid"],
        keys_like=candidates,
    )
    name_matches = name_pairs.filter(
        "parent_uid = least_parent_uid AND levenshtein(name, least_name, 1) >= 0"
    )
    edges = code_matches.union(name_matches.select(code_matches.columns))
    members = connected_components(edges).toDF("unit_uid", "group_uid")
    group_sizes = members.groupBy("group_uid").agg(count("*").alias("group_size"))
    return skew_aware_join(members, group_sizes, ["group_uid"], "inner").select(
        "unit_uid", "group_uid", "group_size"
    )
