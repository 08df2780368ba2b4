"""Single-pass aggregations with small per-group state, and a reproducible audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    xxhash64,
)

from tallyward.model import SERIES_KEY
from tallyward.operators import hierarchy, quality, star
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.reporting import unit_periods
from tallyward.operators.skew import broadcast_if_small


def estimate_distinct_reporters(
    entries: DataFrame, units: DataFrame, programs: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct units and series in the fact table, over a cube of country, health area and quarter.

    HyperLogLog sketches of `2 ** precision` registers (1.2% error by default) are built only at the finest
    grain and merged into the subtotals. `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1).
    """
    dimensions = ["country_name", "health_area", "quarter_label"]
    key_hashes = {
        "approx_units": xxhash64("unit_uid"),
        "approx_series": xxhash64(*SERIES_KEY),
    }
    sketches = [
        hll_sketch_agg(key, precision).alias(name) for name, key in key_hashes.items()
    ]
    base_aggregates = (
        hierarchy.with_country(filter_valid_entries(entries), units)
        .transform(star.with_program, programs)
        .transform(quality.with_period)
        .transform(quality.with_quarter)
        .groupBy(*dimensions)
        .agg(count("*").alias("rows"), *sketches)
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
        .select("rolled_up", *dimensions, "row_count", *key_hashes)
    )


def compute_lag_percentiles(
    entries: DataFrame, units: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute reporting lag percentiles per country and quarter.

    Lags are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    group_key = ["country_name", "quarter_label"]
    histogram = (
        hierarchy.with_country(filter_valid_entries(entries), units)
        .transform(quality.with_flags)
        .transform(quality.with_quarter)
        .groupBy(*group_key, col("days_since_period_end").alias("delay"))
        .agg(
            count("days_since_period_end").alias("rows"),
            count_if("is_late_reported").alias("late"),
        )
        .filter("rows > 0")
    )
    group_window = Window.partitionBy(*group_key)
    return (
        histogram.withColumn(
            "so_far", F.sum("rows").over(group_window.orderBy("delay"))
        )
        .withColumn("total", F.sum("rows").over(group_window))
        .groupBy(*group_key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late").alias("late_rows"),
            *(
                expr(f"min(IF(100 * so_far >= {p} * total, delay, NULL)) AS lag_p{p}")
                for p in percentiles
            ),
        )
    )


def find_frequent_values(entries: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find the raw values whose relative frequency within an element is at least `min_support`.

    Values below half that frequency are never returned. A frequent-items sketch per element avoids counting
    every distinct value, and is sized to keep the frequency error under a tenth of `min_support`.
    """
    cutoff = 0.75 * min_support
    sketch_expr = (
        f"approx_top_k(raw_value, {int(2 / min_support)}, {int(40 / min_support)})"
    )
    return (
        filter_valid_entries(entries)
        .filter("raw_value IS NOT NULL")
        .groupBy("element_uid")
        .agg(count("*").alias("element_rows"), expr(sketch_expr).alias("leaders"))
        .selectExpr(
            "element_uid",
            "element_rows",
            "inline(leaders) AS (raw_value, approx_count)",
        )
        .filter(col("approx_count") >= cutoff * col("element_rows"))
        .select("element_uid", "raw_value", "element_rows", "approx_count")
    )


def draw_audit_sample(
    entries: DataFrame, units: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of up to `sample_size` facility reports per country and quarter.

    Reports are ranked by a seeded hash, so row order and duplicates never affect the sample. Each task keeps
    only its local top `sample_size` rows per stratum before the shuffle.
    """
    stratum_key = ["country_name", "quarter_label"]
    facility_countries = hierarchy.facilities(
        hierarchy.get_unit_countries(units)
    ).filter("country_name IS NOT NULL")
    reports = (
        quality.filter_monthly_periods(unit_periods(entries))
        .select("unit_uid", "period_start")
        .distinct()
        .join(broadcast_if_small(facility_countries), "unit_uid")
        .transform(quality.with_quarter)
    )
    sampling_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "unit_uid", "period_start"), "unit_uid", "period_start"
    )
    sampled_reports = reports.withColumn(
        "draw", row_number().over(sampling_window)
    ).filter(col("draw") <= sample_size)
    stratum_sizes = reports.groupBy(*stratum_key).agg(count("*").alias("stratum_size"))
    return sampled_reports.join(stratum_sizes, stratum_key).selectExpr(
        "unit_uid",
        "period_start",
        *stratum_key,
        "stratum_size",
        f"stratum_size / least(stratum_size, {sample_size}) AS sample_weight",
    )
