"""Test the warehouse job end to end, from JSON input files to output datasets and the exit code."""

import pytest

from tallyward.__main__ import main
from tallyward.plans.warehouse import (
    OPTIONAL_REPORTS,
    run_warehouse,
    get_stored_row_counts,
)
from tests.messy_tables import (
    build_metadata_export,
    build_program_export,
    build_unit_export,
    build_value_export,
)
from tests.support import (
    SMALL_METADATA,
    assert_rows_equal,
    get_parquet_mtimes,
    entry,
    build_unit_tree,
)

RUN_METADATA_DATASETS = ["_progress", "run_log", "run_unreadable_files"]
BASELINE_ENTRIES = [
    entry(value, f"2024{month:02d}") for month, value in enumerate(["9", "11"] * 5, 1)
]


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes the four exports to the input directory and returns its path."""

    def write_exports(
        entries: list[dict],
        units: list[dict] = SMALL_METADATA["org_units"],
        subfolder: str = "",
    ) -> str:
        exports = {
            "data_values": build_value_export(entries, indent=2),
            "metadata": build_metadata_export(
                SMALL_METADATA["data_elements"], SMALL_METADATA["option_combos"]
            ),
            "org_units": build_unit_export(units),
            "programs": build_program_export(SMALL_METADATA["health_programs"]),
        }
        (tmp_path / "input" / subfolder).mkdir(parents=True, exist_ok=True)
        for name, json_text in exports.items():
            (tmp_path / "input" / subfolder / f"{name}.json").write_text(json_text)
        return str(tmp_path / "input")

    return write_exports


def test_cli_flags_enable_optional_steps(spark, deliver, output):
    cli_args = [
        "--output-dir",
        output.root,
        *"--validate-contract --incremental --anomalies --drift --dedupe".split(),
    ]
    assert main(["load", "--input-dir", deliver(BASELINE_ENTRIES), *cli_args]) == 0
    assert output.read("metadata_drift").isEmpty()
    initial_mtimes = get_parquet_mtimes(output.path("fact"))

    units = SMALL_METADATA["org_units"] + build_unit_tree("/c/r/d/f3")
    assert (
        main(
            [
                "load",
                "--input-dir",
                deliver(
                    [*BASELINE_ENTRIES, *BASELINE_ENTRIES, entry("90", "202411")], units
                ),
                *cli_args,
            ]
        )
        == 0
    )
    assert initial_mtimes.items() < get_parquet_mtimes(output.path("fact")).items()
    assert output.read("fact").count() == 11
    assert_rows_equal(output.read("anomalies").select("month_value"), [(90.0,)])
    assert_rows_equal(
        output.read("metadata_drift").select("uid", "change_type"), [("f3", "added")]
    )
    assert output.read("contract_report").filter("passed").count() == 23

    assert run_warehouse(spark, deliver(BASELINE_ENTRIES), output.root) == 0
    assert all(output.read(name).isEmpty() for name in OPTIONAL_REPORTS)
