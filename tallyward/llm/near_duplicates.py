"""Near-duplicate document detection using MinHash LSH with tensored banding.

No step enumerates all pairs in a bucket, so the cost stays linear even for a huge duplicate group or a passage
shared by millions of documents:

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. In each hash table, every bucket member is compared with the bucket's smallest-id member on full shingle sets.
3. If a bucket still spans multiple connected components, an exact prefix filter finds all remaining edges between
   them. Large groups are first clustered around hubs, their most representative members.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from tallyward.llm import prefix_filter
from tallyward.llm.columns import get_unused_column_name
from tallyward.llm.components import find_connected_components, with_component
from tallyward.llm.membership import KeySet
from tallyward.llm.minhash import (
    SimilarityConfig,
    TensoredBanding,
    count_shared_shingles,
    shingles,
    sketch,
)
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import stage

# Above this many comparisons per prefix filter entry, it is cheaper to cluster around hubs first,
# as long as each round halves the number of comparisons.
_LARGE_BUCKET_THRESHOLD = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: TensoredBanding = TensoredBanding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning one row per id with `n_shingles`, `component_id`, `kept` and `n_rows`.

    `component_id` is the smallest id in the document's connected component. Every match is verified on the full
    shingle sets, and `banding.miss_probability` gives the probability of a false negative.

    A text that is null or has no words has no shingles and no matches. Texts are never truncated. The `n_rows`
    rows that share an id count as one document; if their texts differ, the one with the largest hash is used.
    Rows with a null id are excluded, other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).filter("id IS NOT NULL")
    row_sketches = texts.select(
        "id",
        xxhash64("text").alias("version"),
        sketch(col("text"), similarity.words, banding).alias("sketch"),
    )
    doc_sketches = row_sketches.groupBy("id").agg(
        max_by("sketch", "version").alias("sketch"), count("*").alias("n_rows")
    )
    doc_sketches = stage(doc_sketches.select("id", "n_rows", "sketch.*"))
    distinct_sketches = doc_sketches.filter("size > 0").groupBy("digest")
    distinct_sketches = stage(
        distinct_sketches.agg(
            F.min("id").alias("id"),
            *(first(name).alias(name) for name in ("size", "left", "right")),
        )
    )

    components = _find_similar_components(
        stage(_build_bucket_star_edges(distinct_sketches)), texts, similarity
    )
    digest_components = with_component(
        distinct_sketches.select("digest", "id"), components, "id", "component_id"
    ).drop("id")
    component_id = coalesce("component_id", "id")
    return skew_aware_join(doc_sketches, digest_components, ["digest"]).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: TensoredBanding = TensoredBanding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with a null id or no words belong to no group and are retained.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, banding, id_column, text_column
    )
    duplicates = stage(
        groups.filter("NOT kept OR n_rows > 1").select(id_column, "kept")
    )
    unaffected_docs = KeySet(duplicates.select(id_column)).others(docs)
    repeated_ids = duplicates.filter("kept").select(id_column)
    if repeated_ids.isEmpty():
        return unaffected_docs
    temp_column = get_unused_column_name(docs, "place")
    dedup_window = Window.partitionBy(id_column).orderBy(xxhash64(text_column).desc())
    repeated_docs = (
        KeySet(repeated_ids)
        .matching(docs.select(id_column, struct("*").alias(temp_column)))
        .select(f"{temp_column}.*")
    )
    return unaffected_docs.union(
        repeated_docs.withColumn(temp_column, row_number().over(dedup_window))
        .filter(f"{temp_column} = 1")
        .drop(temp_column)
    )


def _build_bucket_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair each id `b` with the smallest id `a` in each of its buckets. `crowded` flags buckets with 3+ members."""
    half_keys = sketches.select("id", "size", "right", explode("left").alias("half"))
    # Drop unique left half-keys, since they cannot produce a bucket collision.
    shared_half_keys = KeySet(
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    entries = stage(shared_half_keys.matching(half_keys)).select(
        "id", "size", "half", explode("right").alias("other_half")
    )
    entries = entries.select("id", "size", xxhash64("half", "other_half").alias("key"))

    buckets = entries.groupBy("key").agg(
        F.min("id").alias("a"),
        min_by("size", "id").alias("size_a"),
        count("*").alias("members"),
    )
    members = skew_aware_join(
        entries.toDF("b", "size_b", "key"),
        stage(buckets.filter("members > 1")),
        ["key"],
        "inner",
    )
    pairs = members.filter("a != b").groupBy("a", "b", "size_a", "size_b")
    return pairs.agg((F.max("members") > 2).alias("crowded"))


def _find_similar_components(
    star_edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components formed by near-duplicate pairs within buckets."""
    candidate_ids = KeySet(
        star_edges.select(explode(array("a", "b")).alias("id")).distinct()
    )
    texts = stage(
        candidate_ids.matching(texts)
        .groupBy("id")
        .agg(max_by("text", xxhash64("text")).alias("text"))
    )
    components = find_connected_components(_confirmed(star_edges, texts, similarity))

    unresolved_docs = texts.join(
        broadcast_if_small(_find_unresolved_members(star_edges, components)), "id"
    )
    unresolved_docs = unresolved_docs.withColumn(
        "set", shingles(col("text"), similarity.words)
    )
    entries = prefix_filter.build_prefix_entries(
        stage(unresolved_docs.select("id", "component", "size", "set.*")), similarity
    )
    entries = prefix_filter.filter_viable_entries(entries, similarity)
    prev_comparisons = math.inf
    while (
        _LARGE_BUCKET_THRESHOLD
        < (comparisons := prefix_filter.estimate_comparisons_per_entry(entries))
        < prev_comparisons / 2
    ):
        pairs = stage(prefix_filter.generate_hub_candidates(entries, similarity))
        prev_comparisons = comparisons
        components = find_connected_components(
            _confirmed(pairs, texts, similarity).union(components)
        )
        entries = stage(
            with_component(entries.drop("component"), components, "id", "component")
        )
        entries = prefix_filter.filter_viable_entries(entries, similarity)
    if (
        not comparisons
        or (
            pairs := stage(prefix_filter.generate_all_candidates(entries, similarity))
        ).isEmpty()
    ):
        return components
    return find_connected_components(
        _confirmed(pairs, texts, similarity).union(components)
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) whose full shingle sets meet the Jaccard similarity threshold."""
    sizes = col("size_a"), col("size_b")
    pairs = pairs.filter(similarity.links(least(*sizes), *sizes))
    for endpoint in ("b", "a"):
        pairs = skew_aware_join(
            pairs, texts.toDF(endpoint, f"text_{endpoint}"), [endpoint], "inner"
        )
    pairs_with_overlap = pairs.withColumn(
        "shared", count_shared_shingles(col("text_a"), col("text_b"), similarity.words)
    )
    return pairs_with_overlap.filter(similarity.links(col("shared"), *sizes)).select(
        "a", "b"
    )


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of `crowded` buckets whose star center (smallest id) has a candidate in another component."""
    crowded_edges = with_component(
        star_edges.filter("crowded"), components, "a", "component_a"
    )
    crowded_edges = stage(with_component(crowded_edges, components, "b", "component"))
    unresolved_centers = (
        crowded_edges.filter("component != component_a").select("a").distinct()
    )
    return (
        skew_aware_join(crowded_edges, unresolved_centers, ["a"], "semi")
        .selectExpr("b AS id", "component", "size_b AS size")
        .distinct()
    )
