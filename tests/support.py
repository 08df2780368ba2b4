"""Test helpers for building input tables, running reference SQL and comparing results."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.sources.tables import TABLE_SCHEMAS


def entry(value="1", period="202401", unit="f1", element="visits", **overrides) -> dict:
    """Build a `data_values` row with valid defaults and optional column overrides."""
    columns = {
        "element_uid": element,
        "period_code": period,
        "unit_uid": unit,
        "raw_value": value,
    }
    defaults = {
        "combo_uid": "all",
        "last_updated": "2024-02-05T10:00:00.000",
        "received_on": date(2024, 2, 5),
    }
    return defaults | columns | overrides


def unit(uid, path=None, level=None, parent=None, name=None, code=None) -> dict:
    """Build an `org_units` row."""
    parent_unit = None if parent is None else {"uid": parent}
    columns = {
        "unit_name": name,
        "unit_code": code,
        "unit_level": level,
        "unit_path": path,
    }
    return {"unit_uid": uid, "parent_unit": parent_unit, **columns}


def build_unit_tree(*paths: str) -> list[dict]:
    """Build `org_units` rows with the level and parent derived from each path and the uppercased uid as the name."""
    lineages = [[None, *path.split("/")[1:]] for path in paths]
    return [
        unit(lineage[-1], path, len(lineage) - 1, lineage[-2], lineage[-1].upper())
        for path, lineage in zip(paths, lineages)
    ]


def element(uid, value_type="INTEGER_ZERO_OR_POSITIVE", aggregation="SUM") -> dict:
    """Build a `data_elements` row."""
    return {
        "element_uid": uid,
        "element_name": uid.title(),
        "value_type": value_type,
        "aggregation_type": aggregation,
    }


def program(uid, health_area, country, element_uids) -> dict:
    """Build a `health_programs` row."""
    return {
        "program_uid": uid,
        "health_area": health_area,
        "country": country,
        "element_uids": element_uids,
    }


SMALL_METADATA = {
    "data_elements": [
        element("visits"),
        element("tests"),
        element("share", "PERCENTAGE", "AVERAGE"),
    ],
    "option_combos": [{"combo_uid": "all", "combo_name": "default"}],
    "org_units": build_unit_tree("/c", "/c/r", "/c/r/d", "/c/r/d/f1", "/c/r/d/f2"),
    "health_programs": [program("eyes", "Eye Care", "C", ["visits", "tests"])],
}


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small local DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table((dict(zip(column_names, row)) for row in rows), schema),
        schema,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet to a new directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{round(value, 7) + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*column_values)),
        key=_sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sorted(result, key=_sort_key)
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the reference query."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
