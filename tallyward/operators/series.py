"""Build clean monthly time series and compute their changes and trends.

A series has at most one row per month, so every window in this module is bounded by the number of months.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    regr_r2,
    regr_slope,
    when,
    year,
)

from tallyward.functions import periods
from tallyward.functions.arithmetic import percent_change
from tallyward.model import SERIES_KEY
from tallyward.operators import hierarchy, versions
from tallyward.operators.skew import (
    broadcast_if_small,
    is_small,
    estimate_partition_count,
)


def aggregate_monthly_values(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """Aggregate the current, usable values in `rows` to one per unit, element and month.

    Rates are averaged and everything else is summed. `month` is the month index of `period_start`.
    """
    return (
        versions.filter_usable_values(versions.keep_latest(rows), elements)
        .groupBy(*SERIES_KEY, "period_start", "value_type", "aggregation_type")
        .agg(count("*").alias("value_count"), F.sum("typed_value").alias("total"))
        .selectExpr(
            "* EXCEPT (total)",
            "IF(aggregation_type = 'AVERAGE', total / value_count, total) AS month_value",
            "aggregation_type <=> 'SUM' AS is_additive",
        )
        .withColumn("month", periods.month_index("period_start"))
    )


def filter_registered_units(series: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the series of registered units."""
    return series.join(
        broadcast_if_small(units.select("unit_uid").distinct()), "unit_uid"
    )


def monthly_series(
    entries: DataFrame, elements: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the monthly value per known unit and element, excluding duplicate and superseded entries."""
    monthly = versions.aggregate_by_series(
        entries, lambda rows: aggregate_monthly_values(rows, elements)
    )
    if not is_small(units):
        # Repartition explicitly, or the join's shuffle would leave downstream windows with a few large partitions.
        monthly, units = (
            df.repartition(estimate_partition_count(entries), "unit_uid")
            for df in (monthly, units)
        )
    return filter_registered_units(monthly, units)


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month index, so range frames are measured in months."""
    return Window.partitionBy(*keys).orderBy("month")


def join_country_names(series: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the series of units whose country is known, adding `country_name`."""
    countries = (
        hierarchy.get_unit_countries(units)
        .filter("country_name IS NOT NULL")
        .drop("unit_level")
    )
    return series.join(broadcast_if_small(countries), "unit_uid")


def compute_district_totals(series: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the monthly total of each additive element per district."""
    districts = (
        hierarchy.get_unit_ancestors(units)
        .filter("district_uid IS NOT NULL")
        .select("unit_uid", "district_uid")
    )
    return (
        series.filter("is_additive")
        .join(broadcast_if_small(districts), "unit_uid")
        .groupBy("district_uid", "element_uid", "period_start", "month")
        .agg(count("*").alias("unit_count"), F.sum("month_value").alias("month_total"))
    )


def compute_district_monthly_change(series: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the month-over-month and year-over-year change in district totals."""
    window = monthly_window("district_uid", "element_uid")
    month_offsets = {"prev_total": -1, "year_ago_total": -12}
    return (
        compute_district_totals(series, units)
        .withColumns(
            {
                name: F.max("month_total").over(window.rangeBetween(offset, offset))
                for name, offset in month_offsets.items()
            }
        )
        .withColumn("mom_pct", percent_change("month_total", "prev_total"))
        .withColumn("yoy_pct", percent_change("month_total", "year_ago_total"))
        .drop("month")
    )


def compute_rolling_calendar_average(series: DataFrame, months: int = 3) -> DataFrame:
    """Return each value with its rolling mean over `months` calendar months and, if additive, its year-to-date total."""
    window = monthly_window(*SERIES_KEY)
    rolling_window = window.rangeBetween(1 - months, 0)
    ytd_window = Window.partitionBy(*SERIES_KEY, year("period_start")).orderBy("month")
    return series.select(
        *SERIES_KEY,
        "period_start",
        "month_value",
        count("*").over(rolling_window).alias("months_used"),
        avg("month_value").over(rolling_window).alias(f"rolling_{months}m_avg"),
        when(col("is_additive"), F.sum("month_value").over(ytd_window)).alias(
            "year_to_date"
        ),
    )


def interpolate_missing_months(series: DataFrame) -> DataFrame:
    """Fill the missing months in each series by linear interpolation."""
    window = monthly_window(*SERIES_KEY)
    spans = series.withColumns(
        {
            "span": coalesce(lead("month").over(window) - col("month"), lit(1)),
            "next_value": lead("month_value").over(window),
        }
    )
    return spans.selectExpr("*", "explode(sequence(0, span - 1)) AS step").selectExpr(
        *SERIES_KEY,
        "add_months(period_start, step) AS period_start",
        "IF(step = 0, month_value, month_value + (next_value - month_value) * step / span) AS month_value",
        "step > 0 AS is_filled",
    )


def fit_linear_trends(series: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares line to each series with at least `min_months` values. The intercept is at its first month."""
    regression_stats = series.groupBy(*SERIES_KEY).agg(
        count("*").alias("month_count"),
        regr_slope("month_value", "month").alias("slope"),
        regr_r2("month_value", "month").alias("explained"),
        avg("month_value").alias("mean_value"),
        expr("(sum(month) - count(*) * min(month)) / count(*) AS mean_age"),
        expr("min(month_value) = max(month_value) AS is_flat"),
    )
    return regression_stats.filter(col("month_count") >= min_months).selectExpr(
        *SERIES_KEY,
        "month_count",
        "slope",
        "mean_value - slope * mean_age AS intercept",
        "IF(is_flat, NULL, explained) AS r_squared",
    )
