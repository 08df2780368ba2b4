"""Forecasting and imputation with a shared robust seasonal model.

On a log scale, each value is modelled as the series median plus the element's seasonal effect plus a slowly
varying local level. Seasonal effects are pooled across all series of an element, because a single series has
few observations per calendar month. Deviations are clipped to limit the influence of data entry errors.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, lit, median, size, when

from tallyward.functions import periods
from tallyward.model import SERIES_KEY
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

# Clipping threshold for log deviations: about a factor of two.
_MAX_DEVIATION = 0.7
# Exponential decay factor applied to weights per month of distance.
_DECAY = 0.85
# Pseudo-counts that shrink seasonal effects and local levels towards zero.
_SEASON_PRIOR, _LEVEL_PRIOR = 3, 0.5


def _build_timelines(
    df: DataFrame, keys: list[str], value_col: str, is_training: Column
) -> DataFrame:
    """Return one row per series with `actuals` by month and model inputs derived only from the training rows."""
    return stage(
        df.withColumn("seen", when(is_training, col(value_col)))
        .withColumn("log_value", expr("IF(seen > 0, ln(least(seen, 1e300)), NULL)"))
        .groupBy(*keys)
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(month, {value_col}))) AS actuals"
            ),
            expr(
                "collect_list(IF(seen > 0, struct(month, log_value), NULL)) AS points"
            ),
            median("log_value").alias("centre"),
            expr("collect_list(IF(seen IS NULL, NULL, month)) AS visible"),
            avg("seen").alias("visible_mean"),
            expr("max_by(seen, IF(seen IS NULL, NULL, month)) AS last_visible"),
        )
    )


def _build_clip_sql(deviation: str) -> str:
    return f"greatest(-{_MAX_DEVIATION}, least({_MAX_DEVIATION}, {deviation}))"


def _estimate_seasonal_effects(timelines: DataFrame) -> DataFrame:
    """Return a map from month of year to log-scale seasonal effect for each element."""
    return (
        timelines.selectExpr("element_uid", "centre", "inline(points)")
        .groupBy("element_uid", expr("pmod(month, 12) AS month_of_year"))
        .agg(
            expr(
                f"sum({_build_clip_sql('log_value - centre')}) / (count(*) + {_SEASON_PRIOR}) AS effect"
            )
        )
        .groupBy("element_uid")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month_of_year, effect))) AS seasons"
            )
        )
    )


def _predict(
    timelines: DataFrame, min_months: int, target_months: str, level_at: str
) -> DataFrame:
    """Return `prediction` and `actual` for the `target_months` of each series with enough training months.

    The local level is estimated around the month `level_at`. Mostly non-positive series are predicted as 0.
    """

    def build_season_sql(month: str) -> str:
        return f"coalesce(try_element_at(seasons, pmod({month}, 12)), 0)"

    deviation = _build_clip_sql(
        f"point.log_value - centre - {build_season_sql('point.month')}"
    )
    weights = (
        f"transform(points, point -> pow({_DECAY}, abs(point.month - {level_at})))"
    )
    level = f"""aggregate(zip_with(weights, deviations, (w, d) -> w * d), 0D, (total, term) -> total + term)
        / aggregate(weights, {_LEVEL_PRIOR}D, (total, w) -> total + w)"""
    return (
        skew_aware_join(
            timelines.filter(size("visible") >= min_months),
            stage(_estimate_seasonal_effects(timelines)),
            ["element_uid"],
        )
        .withColumn("deviations", expr(f"transform(points, point -> {deviation})"))
        .withColumn("month", explode(expr(target_months)))
        .withColumns(
            {"period_start": periods.month_start("month"), "weights": expr(weights)}
        )
        .selectExpr(
            "*",
            f"IF(2 * size(points) < size(visible), 0, exp(centre + {build_season_sql('month')} + {level})) AS prediction",
            "try_element_at(actuals, month) AS actual",
        )
    )


def forecast_totals(
    district_totals: DataFrame, start: date, months: int = 6, min_history: int = 18
) -> DataFrame:
    """Forecast each district's totals for `months` months, using the history before `start`.

    The output includes `baseline` (the last total before `start`) and `actual` (where known) for evaluation.
    """
    keys = ["district_uid", "element_uid"]
    start_month = periods.date_to_month_index(start)
    timelines = _build_timelines(
        district_totals, keys, "month_total", col("month") < start_month
    )
    predictions = _predict(
        timelines,
        min_history,
        f"sequence({start_month}, {start_month + months - 1})",
        level_at=str(start_month - 1),
    )
    return predictions.selectExpr(
        *keys,
        "period_start",
        "prediction AS forecast",
        "last_visible AS baseline",
        "actual",
    )


def impute_values(
    series: DataFrame, is_holdout: Column | None = None, min_observations: int = 6
) -> DataFrame:
    """Impute missing months within each additive series.

    Rows matching `is_holdout` are excluded from training and also imputed, with their original value as `actual`.
    `baseline` is the mean of the training values.
    """
    is_training = lit(True) if is_holdout is None else ~is_holdout
    timelines = _build_timelines(
        series.filter("is_additive"), SERIES_KEY, "month_value", is_training
    )
    month_range = "sequence(array_min(map_keys(actuals)), array_max(map_keys(actuals)))"
    return _predict(
        timelines,
        min_observations,
        f"array_except({month_range}, visible)",
        level_at="month",
    ).selectExpr(
        *SERIES_KEY,
        "period_start",
        "prediction AS estimate",
        "visible_mean AS baseline",
        "actual",
    )
