"""Maintain running national totals in which corrections replace previously reported values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyward.functions.arithmetic import (
    EXACT_DECIMAL_TYPE,
    INTEGRAL_DECIMAL_TYPE,
    decimal_if_fractional,
    value_if_overflow_risk,
    decimal_if_integral,
)
from tallyward.model import OBSERVATION_KEY
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.skew import skew_aware_join
from tallyward.sources.tables import Tables
from tallyward.stores.batches import UpsertTable
from tallyward.stores.current_values import CurrentValues
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_KEY = ["country_name", "element_uid", "period_start"]
_SCHEMA = f"""
    country_name STRING, element_uid STRING, period_start DATE, outsized_value DOUBLE,
    observation_count BIGINT, usable_count BIGINT, fractional_volume {EXACT_DECIMAL_TYPE}, whole_volume {INTEGRAL_DECIMAL_TYPE}"""


class CorrectedVolumes(StreamJob):
    """Adds each latest value and retracts the one it supersedes, using exact decimals to avoid rounding drift.

    Values that could overflow a decimal sum are counted in separate rows instead of being summed, so they can
    also be retracted exactly.
    """

    columns = [*OBSERVATION_KEY, "raw_value", "last_updated"]

    def __init__(self, output: OutputFolder, elements: DataFrame, units: DataFrame):
        super().__init__(output)
        self.elements = resolve.filter_additive_elements(elements)
        self.countries = hierarchy.get_unit_countries(units)
        self.values = CurrentValues(output)
        self.totals = UpsertTable(
            output, "corrected_volumes", _SCHEMA, [*_KEY, "outsized_value"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.values.merge(batch_df, batch_id)
        changes = self.values.read_batches([batch_id]).filter(
            "period_start IS NOT NULL"
        )
        signed_values_expr = (
            "stack(2, 1, raw_value, -1, replaced_value) AS (sign, raw_value)"
        )
        signed_changes = (
            skew_aware_join(changes, self.countries, ["unit_uid"])
            .transform(resolve.of_elements, self.elements)
            .selectExpr(*_KEY, "value_type", "is_new", signed_values_expr)
            .filter("sign = 1 OR NOT is_new")
            .transform(quality.with_typed_value)
        )
        deltas = signed_changes.groupBy(
            *_KEY, value_if_overflow_risk("typed_value").alias("outsized_value")
        ).agg(
            F.sum("sign").alias("observation_count"),
            expr("sum(IF(typed_value IS NULL, 0, sign)) AS usable_count"),
            F.sum(decimal_if_fractional("sign * typed_value")).alias(
                "fractional_volume"
            ),
            F.sum(decimal_if_integral("sign * typed_value")).alias("whole_volume"),
        )
        self.totals.commit(self.totals.plus(deltas, before=batch_id), batch_id)

    def result(self) -> DataFrame:
        volume_terms = [
            "fractional_volume",
            "whole_volume",
            "nullif(usable_count, 0) * outsized_value",
        ]
        volume_expr = " + ".join(
            f"coalesce(double(sum({term})), 0)" for term in volume_terms
        )
        count_aggs = [
            F.sum(name).alias(name) for name in ("observation_count", "usable_count")
        ]
        return (
            self.totals.read()
            .groupBy(*_KEY)
            .agg(*count_aggs, expr(volume_expr).alias("volume"))
        )


def stream_corrected_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream and return monthly totals per country and element."""
    tables = Tables(spark, data_dir)
    job = CorrectedVolumes(
        OutputFolder(spark, output_dir), tables.elements, tables.units
    )
    return replay_entries(job, tables.entries)
