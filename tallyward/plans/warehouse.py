"""End-to-end batch job that loads an input folder into a validated star schema and builds all reports."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyward.model import ENTRY_COLUMNS, Lookups
from tallyward.operators import (
    anomalies,
    checks,
    completeness,
    hierarchy,
    series,
    snapshots,
    star,
    versions,
)
from tallyward.operators.checks import ExitCode
from tallyward.operators.ingest import (
    count_entries,
    is_in_affected_months,
    quarantined_entries,
)
from tallyward.plans.ingest import unresolved_datasets
from tallyward.plans.reports import (
    get_cross_country_report_builders,
    get_program_report_builders,
)
from tallyward.plans.star_schema import dimensions
from tallyward.runtime import files
from tallyward.runtime.scratch import stage
from tallyward.runtime.threads import run_concurrently
from tallyward.sources.inputs import InputForm, LoadInput
from tallyward.stores.batches import AppendTable
from tallyward.stores.fact import FactTable
from tallyward.stores.folder import Builders, OutputFolder, write_and_count
from tallyward.stores.progress import Progress, stored_datasets, stored_rows
from tallyward.stores.run_log import RunLog

logger = logging.getLogger(__name__)

# Maps each dataset name to a function that writes the dataset and returns its row count.
Writers = Mapping[str, Callable[[], int]]

REJECT_DATASETS = [
    "quarantine_values",
    "unresolved_elements",
    "unresolved_combos",
    "unresolved_units",
]
MODEL_DATASETS = [
    "facility_completeness",
    "dim_data_element",
    "dim_org_unit",
    "dim_period",
    "dim_program",
    "fact",
]
PROGRAM_REPORTS = [
    "mom_change",
    "rolling_average",
    "country_reporting_rate",
    "top_underreporting",
]
CROSS_COUNTRY_REPORTS = [
    "service_volumes",
    "country_completeness",
    "coverage_matrix",
    "low_completeness_countries",
]
DATASETS = [*REJECT_DATASETS, *MODEL_DATASETS, *PROGRAM_REPORTS, *CROSS_COUNTRY_REPORTS]
OPTIONAL_REPORTS = ["contract_report", "anomalies", "metadata_drift"]

_STATE_SCHEMA = (
    "kind STRING, uid STRING, attributes ARRAY<STRUCT<name: STRING, value: STRING>>"
)


@dataclass(frozen=True)
class LoadOptions:
    """Flags that enable the optional steps of a load.

    Attributes:
        validate_contract: validate the stored fact table and write `contract_report`.
        strict_contract: like `validate_contract`, but a violation fails the load before reports are published.
        incremental: rewrite only the fact partitions whose rows changed. Months without entries are cleared.
        delivered_months: the input is a subset of months, each complete. Overwrite those and preserve all others.
        anomalies: write `anomalies`, the monthly values over three standard deviations from their trailing year.
        drift: write `metadata_drift`, the metadata changes since the last load with this option enabled.
        dedupe: deduplicate to the current entry of each observation before building the model and reports.
    """

    validate_contract: bool = False
    strict_contract: bool = False
    incremental: bool = False
    delivered_months: bool = False
    anomalies: bool = False
    drift: bool = False
    dedupe: bool = False


class WarehouseLoad:
    """A single run of the warehouse job.

    Quality gates run first. If one fails, only the reject datasets are written, and the star schema and
    reports from the last successful load are left unchanged. If the previous run on this output folder was
    interrupted and the input and options are unchanged, its completed datasets are reused.
    Every run records its counts and exit code in the `RunLog`, even on failure.
    """

    def __init__(
        self,
        source: LoadInput,
        output: OutputFolder,
        options: LoadOptions = LoadOptions(),
    ):
        self.source = source
        self.output = output
        self.options = options
        self.fact = FactTable(output)
        fingerprint = hashlib.sha256(
            f"{source.fingerprint()} {options}".encode()
        ).hexdigest()[:16]
        self.progress = Progress(output, fingerprint)
        self.log = RunLog(output)
        self._run_no = self.log.next_run()
        self._counts = {}

    def run(self) -> ExitCode:
        """Run the load and return the exit code of the quality gates. Exceptions propagate to the caller."""
        exit_code = ExitCode.ERROR
        try:
            exit_code = self._load()
        finally:
            self.log.record(
                self._run_no, stored_rows(self.output) | self._counts, exit_code
            )
            logger.info(
                "Run %d took in %s and stored %s",
                self._run_no,
                self._counts,
                stored_rows(self.output),
            )
        self.progress.finish()
        return exit_code

    def publish_reports(self, reports: Builders) -> None:
        """Write the reports. They read from the stored fact table, so this is the last step."""
        self._store(self._writers(reports))

    def _load(self) -> ExitCode:
        entries, lookups, value_files = self.source.read()
        exit_code, lookups_with_hierarchy, _ = run_concurrently(
            self.output.spark,
            [
                partial(self._check_gates, entries),
                lambda: lookups._replace(
                    units=stage(hierarchy.build_unit_hierarchy(lookups.units))
                ),
                partial(self._account_for, value_files),
            ],
        )
        reject_builders = {
            "quarantine_values": lambda: quarantined_entries(entries),
            **unresolved_datasets(
                entries, lookups.elements, lookups.combos, lookups.units
            ),
        }
        entries_to_load = (
            stage(versions.get_current_entries(entries))
            if self.options.dedupe
            else entries
        )
        if exit_code != ExitCode.OK or self.options.delivered_months:
            self._counts["fact_rows"] = star.build_fact(
                entries_to_load, lookups_with_hierarchy
            ).count()
        if exit_code != ExitCode.OK:
            self._store(self._writers(reject_builders))
            return exit_code

        write_model = (
            self._merge_months if self.options.delivered_months else self._replace_model
        )
        all_entries = write_model(
            entries_to_load, lookups_with_hierarchy, reject_builders
        )
        self._check_contract()
        self.publish_reports(self._reports(all_entries, lookups))
        for name in set(OPTIONAL_REPORTS).difference(stored_datasets(self.output)):
            self.output.empty(name)
        return exit_code

    def _check_gates(self, entries: DataFrame) -> ExitCode:
        self._counts.update(count_entries(entries).first().asDict())
        # Every valid entry yields at least one fact row, so the valid count shows whether the fact table will be empty.
        counts_query = "SELECT :entry_count AS entry_count, :quarantined_count AS quarantined_count, :valid_count AS fact_rows"
        gates = checks.quality_gates(
            self.output.spark.sql(counts_query, args=dict(self._counts))
        ).collect()
        for gate in gates:
            if not gate.passed:
                logger.error("Gate %s failed with %s", gate.gate, gate.observed)
        return ExitCode(gates[0].exit_code)

    def _account_for(self, value_files: DataFrame | None) -> None:
        if value_files is None:
            return
        file_count, unreadable_count = value_files.selectExpr(
            "count(*)", "count_if(NOT is_readable)"
        ).first()
        self._counts.update(file_count=file_count, unreadable_files=unreadable_count)
        self.log.record_unreadable(self._run_no, value_files.filter("NOT is_readable"))
        if unreadable_count:
            logger.warning(
                "%d of %d value exports are unreadable", unreadable_count, file_count
            )

    def _writers(self, builders: Builders) -> Writers:
        def write_dataset(name: str) -> int:
            return write_and_count(builders[name](), partial(self.output.write, name))

        return {name: partial(write_dataset, name) for name in builders}

    def _store(self, writers: Writers) -> None:
        """Write datasets concurrently, skipping those completed by an earlier run of this load."""

        def write_and_record_progress(name: str) -> None:
            self.progress.record(name, writers[name]())
            logger.info("Stored %s", name)

        pending = [name for name in writers if name not in self.progress.stored_earlier]
        run_concurrently(
            self.output.spark,
            [partial(write_and_record_progress, name) for name in pending],
        )

    def _sync_fact(self, entries: DataFrame, lookups: Lookups) -> int:
        partition_stats = self.fact.sync(
            entries, lookups, keep_other_months=self.options.delivered_months
        )
        return partition_stats.agg(F.sum("rows_after")).first()[0]

    def _replace_model(
        self, entries: DataFrame, lookups: Lookups, reject_builders: Builders
    ) -> DataFrame:
        """Write the reject and model datasets for a full export, and return the entries the model was built from."""
        load_fact = partial(
            self._sync_fact if self.options.incremental else self.fact.write,
            entries,
            lookups,
        )
        model_builders = {
            "facility_completeness": partial(
                _compute_facility_completeness, entries, lookups
            ),
            **dimensions(entries, lookups),
        }
        self._store(
            {"fact": load_fact, **self._writers({**model_builders, **reject_builders})}
        )
        self._counts["fact_rows"] = stored_rows(self.output)["fact"]
        return entries

    def _merge_months(
        self, entries: DataFrame, lookups: Lookups, reject_builders: Builders
    ) -> DataFrame:
        """Like `_replace_model`, but overwrite only the delivered months. Reject datasets cover only this delivery."""
        completeness_builders = {
            "facility_completeness": partial(
                self._merged_completeness, entries, lookups
            )
        }
        self._store(
            {
                "fact": partial(self._sync_fact, entries, lookups),
                **self._writers({**completeness_builders, **reject_builders}),
            }
        )
        all_entries = self.fact.read().select(ENTRY_COLUMNS)
        self._store(self._writers(dimensions(all_entries, lookups)))
        return all_entries

    def _merged_completeness(self, entries: DataFrame, lookups: Lookups) -> DataFrame:
        """Union completeness for the delivered months with the stored rows for all other months.

        The retained rows are staged first so that they are still available after a restart.
        """
        delivered_df = _compute_facility_completeness(entries, lookups)
        staging_table = AppendTable(
            self.output,
            "kept_completeness",
            ", ".join(map(" ".join, delivered_df.dtypes)),
        )
        path = self.output.path("facility_completeness")
        existing_df = self.output.spark.read.schema(staging_table.schema).parquet(
            *[path] * files.exists(self.output.spark, path)
        )
        staging_table.commit(
            existing_df.filter(~is_in_affected_months(entries)), self.progress.load
        )
        return (
            staging_table.read_batches([self.progress.load])
            .drop("batch")
            .union(delivered_df)
        )

    def _check_contract(self) -> None:
        if self.options.validate_contract or self.options.strict_contract:
            self._store(
                self._writers(
                    {
                        "contract_report": lambda: checks.validate_contract(
                            self.fact.inspect()
                        )
                    }
                )
            )
        if self.options.strict_contract:
            checks.require_passed(self.output.read("contract_report"))

    def _reports(self, entries: DataFrame, lookups: Lookups) -> Builders:
        fact = self.fact.read()
        reports = {
            **get_program_report_builders(fact),
            **get_cross_country_report_builders(
                fact, self.output.read("facility_completeness")
            ),
        }
        if self.options.anomalies:
            build_monthly_series = partial(
                series.monthly_series, entries, lookups.elements, lookups.units
            )
            reports["anomalies"] = lambda: anomalies.detect_anomalies(
                build_monthly_series()
            ).filter("is_anomaly")
        if self.options.drift:
            reports["metadata_drift"] = lambda: self._drift(lookups)
        return reports

    def _drift(self, lookups: Lookups) -> DataFrame:
        """Snapshot this load's metadata and compare it with the previous snapshot. The first snapshot has no drift."""
        state_table = AppendTable(self.output, "metadata_states", _STATE_SCHEMA)
        load_id = self.progress.load
        current_state = snapshots.metadata_state(
            element=lookups.elements, combo=lookups.combos, unit=lookups.units
        )
        state_table.commit(current_state, load_id)
        previous_load_id = max(state_table.batches(before=load_id), default=load_id)
        return snapshots.metadata_drift(
            state_table.read_batches([previous_load_id]).drop("batch"), current_state
        )


def _compute_facility_completeness(entries: DataFrame, lookups: Lookups) -> DataFrame:
    return completeness.facility_completeness(
        entries, lookups.elements, lookups.units, lookups.programs
    )


def run_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: LoadOptions = LoadOptions(),
    form: InputForm | None = None,
) -> ExitCode:
    """Run the job for a scheduler. Return 0 on success, 2 if a quality gate fails, or 1 after logging any error."""
    try:
        return WarehouseLoad(
            LoadInput(spark, input_dir, form), OutputFolder(spark, output_dir), options
        ).run()
    except Exception:
        logger.exception("The warehouse load failed")
        return ExitCode.ERROR


def get_stored_row_counts(output: OutputFolder) -> DataFrame:
    """Return each standard dataset's row count and the run that wrote it, or nulls if the latest load did not write it."""
    row_counts = stored_rows(output)
    run_numbers = stored_datasets(output)
    stack_rows = [
        f"'{name}', bigint({row_counts.get(name, 'NULL')}), int({run_numbers.get(name, 'NULL')})"
        for name in DATASETS
    ]
    return output.spark.sql(
        f"SELECT stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (dataset, row_count, written_in_run)"
    )


def export_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the JSON exports into the warehouse, and return each dataset's row count with the load's exit code."""
    output = OutputFolder(spark, output_dir)
    exit_code = WarehouseLoad(LoadInput(spark, data_dir), output, options).run()
    return get_stored_row_counts(output).select(
        "dataset", "row_count", lit(exit_code.value).alias("exit_code")
    )


def warehouse_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = date(2025, 5, 1),
) -> DataFrame:
    """Load the archived exports, and return the run log with each run's input counts, reject counts and exit code.

    If the output folder has no run log, first run an initial load of the exports received before `first_load_before`.
    """
    output = OutputFolder(spark, output_dir)
    if RunLog(output).next_run() == 1:
        WarehouseLoad(
            LoadInput(spark, data_dir, "archives", first_load_before), output
        ).run()
    WarehouseLoad(LoadInput(spark, data_dir, "archives"), output).run()
    return RunLog(output).runs()
