"""Maintain three-sigma anomaly alerts as late entries and corrections arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from tallyward.functions import periods
from tallyward.model import OBSERVATION_KEY, SERIES_KEY
from tallyward.operators import anomalies, series
from tallyward.operators.anomalies import BASELINE_MONTHS
from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.skew import broadcast_if_small, aggregate_by_key
from tallyward.runtime.scratch import stage
from tallyward.sources.tables import Tables
from tallyward.stores.batches import UpsertTable
from tallyward.stores.current_values import CurrentValues
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_KEY = [*SERIES_KEY, "period_start"]
_METRIC_COLUMNS = ["month_value", "baseline_mean", "baseline_stddev"]
_SCHEMA = """
    unit_uid STRING, element_uid STRING, period_start DATE,
    month_value DOUBLE, baseline_mean DOUBLE, baseline_stddev DOUBLE, is_open BOOLEAN"""


def _month_index() -> Column:
    return periods.month_index("period_start")


def _year_bucket() -> Column:
    return floor(col("month") / BASELINE_MONTHS)


class AnomalyAlerts(StreamJob):
    """Recomputes alerts for each series changed by a batch, covering the changed months and the following year."""

    columns = [*OBSERVATION_KEY, "raw_value", "last_updated"]

    def __init__(self, output: OutputFolder, elements: DataFrame, units: DataFrame):
        super().__init__(output)
        self.elements, self.units = elements, units
        self.values = CurrentValues(output)
        self.alerts = UpsertTable(output, "anomaly_alerts", _SCHEMA, _KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.values.merge(batch_df, batch_id)
        changes = (
            self.values.read_batches([batch_id])
            .select(*SERIES_KEY, _month_index().alias("month"))
            .dropna()
        )
        # Changes in one year bucket are less than a baseline window apart, so the first and last changed month
        # determine the whole affected range.
        by_year = changes.groupBy(*SERIES_KEY, _year_bucket().alias("year"))
        changed_ranges = stage(
            by_year.agg(F.min("month").alias("since"), F.max("month").alias("until"))
        )
        range_counts = changed_ranges.groupBy("since", "until").count().collect()
        if not range_counts:
            return
        boundary_months = {
            month for start, end, _ in range_counts for month in (start, end)
        }
        history = self._evidence(
            changed_ranges, boundary_months, sum(count for *_, count in range_counts)
        )
        monthly = aggregate_by_key(
            history,
            SERIES_KEY,
            lambda df: series.aggregate_monthly_values(df, self.elements),
        )
        flagged = series.filter_registered_units(
            anomalies.detect_anomalies(monthly).filter("is_anomaly"), self.units
        )

        open_alerts = self.alerts.read(before=batch_id).filter("is_open")
        alert_updates = self.alerts.superseding(
            open_alerts, flagged.withColumn("is_open", lit(True)), "is_open"
        )
        join_ranges = changed_ranges.selectExpr(
            "unit_uid AS unit", "element_uid AS element", "since", "until"
        )
        in_affected_range = _month_index().between(
            col("since"), col("until") + BASELINE_MONTHS
        )
        is_affected = (
            expr("unit_uid = unit AND element_uid = element") & in_affected_range
        )
        self.alerts.commit(
            alert_updates.join(broadcast_if_small(join_ranges), is_affected, "semi"),
            batch_id,
        )

    def _evidence(
        self, changed_ranges: DataFrame, months: set[int], range_count: int
    ) -> DataFrame:
        """Return the stored values within a year of a change to their series, plus some false positives.

        Only months within a year of any change are scanned. A bitmap filter then limits the shuffle to the
        relevant years of the changed series.
        """
        scan_months = {
            month + offset
            for month in months
            for offset in range(-BASELINE_MONTHS, BASELINE_MONTHS + 1)
        }
        series_years = changed_ranges.selectExpr(
            *SERIES_KEY, "explode(sequence(year - 1, year + 1)) AS year"
        )
        key_filter = KeyBitmap(series_years, 3 * range_count)
        stored = (
            self.values.candidates()
            .withColumn("month", _month_index())
            .filter(col("month").isin(scan_months))
        )
        return key_filter.likely(stored.withColumn("year", _year_bucket())).drop(
            "month", "year"
        )

    def result(self) -> DataFrame:
        direction_expr = "IF(month_value > baseline_mean, 'high', 'low') AS direction"
        return (
            self.alerts.read()
            .filter("is_open")
            .selectExpr(*_KEY, *_METRIC_COLUMNS, direction_expr)
        )


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream, raising and retracting anomaly alerts."""
    tables = Tables(spark, data_dir)
    return replay_entries(
        AnomalyAlerts(OutputFolder(spark, output_dir), tables.elements, tables.units),
        tables.entries,
    )
