"""Text column expressions that run in near-linear time in the length of the text."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    substring,
    zip_with,
)

from tallyward.functions.arrays import bind_once, prefix_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 256


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same name."""
    temp_column = get_unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as `(start, end, value)`, in zero-based code points, end exclusive."""

    def add_offsets(matches: Column) -> Column:
        preceding_gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(
                preceding_gaps, matches, lambda gap, value: length(gap) + length(value)
            ),
            operator.add,
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substrings between paired offsets. Plain `substring` would rescan the text for each pair."""

    def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk = (start / _CHUNK_CHARS).cast("int") + 1
        num_chunks = ((end - start) / _CHUNK_CHARS).cast("int") + 2
        return substring(
            array_join(F.slice(chunks, first_chunk, num_chunks), ""),
            start % _CHUNK_CHARS + 1,
            end - start,
        )

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
        lambda chunks: zip_with(
            starts, ends, lambda start, end: slice_chunks(chunks, start, end)
        ),
    )


def gaps(text: Column, spans: Column) -> Column:
    """Return the n + 1 substrings before, between and after n sorted, non-overlapping spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    return extract_substrings(text, starts, ends)
