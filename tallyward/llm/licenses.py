"""Per-file license detection across repositories, using each file's notice or its nearest ancestor license file."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from tallyward.llm.batches import make_text_udf
from tallyward.llm.license_matching import (
    LICENSE_HINT_PATTERN,
    UNRECOGNISED,
    TemplateIndex,
)
from tallyward.llm.license_templates import TEMPLATES
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage
from tallyward.runtime.workers import broadcast_object

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|html|lesser))?$"
_NOTICES_TYPE = "array<struct<license: string, similarity: double>>"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
) -> DataFrame:
    """Detect each file's `license` and its `origin`, given id, `repo`, `path` and `text` columns.

    Headers, footers and license files are matched against the `(license, text)` templates. `notices` lists all
    licenses found in a file, best match first. The best match sets `license` and `similarity`, with `origin`
    set to `own`. A file with no notice inherits from the best-matching license file (`LICENSE`, `COPYING`,
    etc.) in the nearest enclosing directory that has one; `origin` is then `inherited`, and `license_path`
    points to that file. An unmatched license file, or a notice for a version with no template, yields
    `NOASSERTION` and still overrides licenses in ancestor directories. All other files get origin `none` and
    null license fields. Ties are broken alphabetically by license, then path.

    All rows are returned, including duplicates. Texts are never truncated, and null or empty texts have no
    notices. Files without a repo or path neither inherit nor propagate a license. Other columns are ignored,
    and empty input returns an empty result.
    """
    broadcast_index = broadcast_object(files.sparkSession, TemplateIndex(templates))

    def detect_notices(texts: pa.Array) -> pa.Array:
        passage_cache = {}
        hint_mask = pc.match_substring_regex(texts, LICENSE_HINT_PATTERN).to_pylist()
        notices = [
            (
                broadcast_index.value.notices(
                    text.as_py(), min_similarity, passage_cache
                )
                if has_hint
                else []
            )
            for text, has_hint in zip(texts, hint_mask)
        ]
        return pa.array(
            notices,
            pa.list_(pa.struct({"license": pa.string(), "similarity": pa.float64()})),
        )

    scanned = files.select(
        col(id_column).alias("id"),
        "repo",
        "path",
        make_text_udf(detect_notices, _NOTICES_TYPE)("text").alias("found"),
    )
    best_match = get("found", 0)
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    own_license = struct(
        coalesce(best_match["license"], lit(UNRECOGNISED)).alias("license"),
        best_match["similarity"].alias("similarity"),
        col("path").alias("license_path"),
    )
    scanned = stage(scanned).withColumns(
        {
            "directory": _get_directory_segments(col("path")),
            "own": when(best_match.isNotNull() | is_license_file, own_license),
        }
    )

    inherited_licenses = _resolve_inherited_licenses(
        scanned.select("repo", "directory").distinct(), scanned.filter(is_license_file)
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        skew_aware_join(scanned, stage(inherited_licenses), ["repo", "directory"])
        .withColumns(
            {
                "decided": coalesce("own", "inherited"),
                "origin": origin,
                "notices": col("found.license"),
            }
        )
        .select(
            col("id").alias(id_column), "repo", "path", "decided.*", "origin", "notices"
        )
    )


def _get_directory_segments(path: Column) -> Column:
    """Split a file path into directory names, starting from the repository root."""
    return F.filter(
        split(regexp_extract(path, "(?s)^(.*)/", 1), "/"),
        lambda segment: ~segment.isin("", "."),
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each directory's `inherited` license. The ancestor join runs per distinct directory, not per file."""
    sort_key = struct(-zeroifnull("own.similarity"), "own.license", "path")
    directory_licenses = license_files.groupBy(
        "repo", col("directory").alias("ancestor")
    )
    directory_licenses = stage(
        directory_licenses.agg(min_by("own", sort_key).alias("inherited"))
    )
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), array_size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestor_licenses = skew_aware_join(
        ancestors, directory_licenses, ["repo", "ancestor"], "inner"
    )
    return ancestor_licenses.groupBy("repo", "directory").agg(
        max_by("inherited", "depth").alias("inherited")
    )
