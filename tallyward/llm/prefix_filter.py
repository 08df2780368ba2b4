"""Prefix filtering to generate candidate pairs, without false negatives, for sets in different components.

With shingles ordered by ascending frequency, the rarest shingle shared by two similar sets is in a short prefix of
both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). An *entry* is an inverted index
row for a set and one of its prefix shingles. Candidates are id pairs `a`, `b` with their set sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    max_by,
    row_number,
    shiftright,
    struct,
)

from tallyward.llm.minhash import PARITY_WORDS, SimilarityConfig
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

_ENTRY_COLUMNS = ["id", "component", "size", "remaining", "parity"]


def build_prefix_entries(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build prefix index entries from sets with `id`, `component`, `size`, `shingles` and `parity` columns.

    Shingles that occur in only one component are excluded, so a set that only shares a passage has no entries.
    `remaining` counts the entry's shingle and the more frequent ones in its set, which is an upper bound on the
    overlap from that position onwards.
    """
    exploded_df = members.select(
        "id", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = exploded_df.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(component) < max(component) far")
    )
    shared_shingles = skew_aware_join(
        exploded_df,
        stage(shingle_stats.filter("far").drop("far")),
        ["shingle"],
        "inner",
    )
    set_window = Window.partitionBy("id")
    window_columns = {
        "remaining": row_number().over(set_window.orderBy(desc("holders"), "shingle")),
        "typicality": F.sum("holders").over(set_window) / col("size"),
    }
    entries = shared_shingles.withColumns(window_columns).filter(
        similarity.reached(col("remaining"), col("size"))
    )
    return stage(entries.drop("holders").join(members.select("id", "parity"), "id"))


def filter_viable_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the entries that could match a set in another component.

    `is_stray` flags entries outside the component with the most entries for that shingle.
    """
    component_stats = entries.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        count("*").alias("components"),
    )
    viable_entries = skew_aware_join(
        entries, shingle_stats.filter("components > 1"), ["shingle"], "inner"
    )
    viable_entries = viable_entries.filter(
        similarity.links(col("remaining"), col("size"), col("least_size"))
    )
    return stage(
        viable_entries.selectExpr(
            "shingle", *_ENTRY_COLUMNS, "typicality", "component != largest AS is_stray"
        )
    )


def estimate_comparisons_per_entry(entries: DataFrame) -> float:
    """Estimate the average number of `is_stray` entries each entry is compared with in `generate_all_candidates`."""
    shingle_counts = entries.groupBy("shingle").agg(
        count("*").alias("entries"), count_if("is_stray").alias("strays")
    )
    return (
        shingle_counts.selectExpr(
            "sum(double(entries) * strays) / sum(entries)"
        ).first()[0]
        or 0.0
    )


def generate_hub_candidates(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each viable entry with its shingle's hub, producing at most one candidate per entry.

    The hub is the set with the highest `typicality`, such as the original of many copies.
    """
    hubs = entries.groupBy("shingle").agg(
        max_by(struct(*_ENTRY_COLUMNS), struct("typicality", "id")).alias("hub")
    )
    return _join_candidate_pairs(
        entries,
        stage(hubs.select("shingle", "hub.*")),
        "component != other.component",
        similarity,
    )


def generate_all_candidates(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidates covering every cross-component match among the viable entries.

    Entries in a shingle's largest component are never compared with each other.
    """
    return _join_candidate_pairs(
        entries,
        entries.filter("is_stray"),
        "NOT is_stray OR component < other.component",
        similarity,
    )


def _join_candidate_pairs(
    entries: DataFrame,
    other_entries: DataFrame,
    condition: str,
    similarity: SimilarityConfig,
) -> DataFrame:
    size = col("size")
    other_size = col("other.size")
    hamming_distance = sum(
        bit_count(expr(f"parity[{word}] ^ other.parity[{word}]"))
        for word in range(PARITY_WORDS)
    )
    return (
        skew_aware_join(
            entries,
            other_entries.select("shingle", struct(*_ENTRY_COLUMNS).alias("other")),
            ["shingle"],
            "inner",
        )
        .filter(condition)
        .filter(
            similarity.links(least("remaining", "other.remaining"), size, other_size)
        )
        .filter(
            similarity.links(
                shiftright(size + other_size - hamming_distance, 1), size, other_size
            )
        )
        .selectExpr(
            "other.id AS a", "id AS b", "other.size AS size_a", "size AS size_b"
        )
        .distinct()
    )
