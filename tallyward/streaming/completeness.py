"""Track how complete each facility's monthly report is, and when it reached the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from tallyward.functions.arithmetic import percent
from tallyward.model import COMPLETENESS_TARGET, REQUIRED_FIELDS
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.completeness import expected_indicators
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import cached
from tallyward.sources.tables import Tables
from tallyward.stores.batches import UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_KEY = ["unit_uid", "period_start"]
_SCHEMA = """
    unit_uid STRING, period_start DATE, reported_elements BIGINT, expected_indicators BIGINT,
    completeness_percent DOUBLE, reached_80_on DATE, first_arrivals ARRAY<STRUCT<day: DATE, element_uid: STRING>>"""


class LiveCompleteness(StreamJob):
    """Stores the first delivery date of each expected element. State per report is bounded by the catalogue size."""

    columns = [*REQUIRED_FIELDS, "raw_value", "received_on"]

    def __init__(
        self,
        output: OutputFolder,
        elements: DataFrame,
        units: DataFrame,
        programs: DataFrame,
    ):
        super().__init__(output)
        self.elements = elements
        self.countries = broadcast_if_small(hierarchy.get_unit_countries(units))
        self.expected = expected_indicators(programs)
        self.table = UpsertTable(output, "live_completeness", _SCHEMA, _KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_entries = quality.with_typed_value(
            resolve.with_element(
                quality.filter_monthly_periods(filter_valid_entries(batch_df)),
                self.elements,
            )
        )
        arrival_dates = (
            typed_entries.filter("typed_value IS NOT NULL")
            .groupBy(*_KEY, "element_uid")
            .agg(F.min("received_on").alias("day"))
        )
        with cached(arrival_dates) as arrivals:
            # Superseded report rows are safe to include, because first arrival dates can only move earlier.
            stored = KeyBitmap(arrivals.select(_KEY), arrivals.count()).likely(
                self.table.candidates(before=batch_id)
            )
            first_arrivals = (
                arrivals.unionByName(stored.select(*_KEY, inline("first_arrivals")))
                .repartition(*_KEY)
                .groupBy(*_KEY, "element_uid")
                .agg(F.min("day").alias("day"))
            )
            reports = first_arrivals.groupBy(*_KEY).agg(
                expr("sort_array(collect_list(struct(day, element_uid))) AS arrivals")
            )
            self.table.commit(self._measure(reports), batch_id)

    def _measure(self, reports: DataFrame) -> DataFrame:
        arrivals_expr = "filter(arrivals, arrival -> array_contains(expected_set, arrival.element_uid)) AS first_arrivals"
        required_count_expr = (
            f"int(ceil(expected_indicators * {COMPLETENESS_TARGET} / 100))"
        )
        return (
            skew_aware_join(
                reports.join(self.countries, "unit_uid"),
                self.expected,
                ["country_name"],
                "inner",
            )
            .selectExpr("*", arrivals_expr)
            .withColumn("reported_elements", expr("bigint(size(first_arrivals))"))
            .filter("reported_elements > 0")
            .withColumn(
                "reached_80_on",
                expr(f"get(first_arrivals.day, {required_count_expr} - 1)"),
            )
            .withColumn(
                "completeness_percent",
                percent("reported_elements", "expected_indicators"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("first_arrivals", "batch")


def stream_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream and return completeness per facility and month."""
    tables = Tables(spark, data_dir)
    job = LiveCompleteness(
        OutputFolder(spark, output_dir), tables.elements, tables.units, tables.programs
    )
    return replay_entries(job, tables.entries)
