"""Detect monthly reports with anomalous combinations of values.

A facility's baseline is the median of the positive values in each of its series. A change in overall volume
affects all values equally and is not an anomaly, so each report's median shift is subtracted. The residuals
are then scaled by each element's variability across all facilities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, median, struct, when

from tallyward.model import SERIES_KEY
from tallyward.operators.ranking import with_rank
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

_REPORT_KEY = ["unit_uid", "period_start"]
# Lower bound on an element's log-scale standard deviation, so that tiny changes never score as anomalies.
_MIN_SCALE = 0.05


def score_report_anomalies(
    series: DataFrame, min_months: int = 6, min_values: int = 3
) -> DataFrame:
    """Compute an anomaly score for each report and rank it within its month.

    `unusual_score` is the root mean square of the standardized residuals, about 1 for a typical report.
    The output includes the most anomalous element and its expected value given the rest of the report.

    Scoring requires `min_values` additive values whose series have `min_months` positive values. Other reports
    get nulls and an `unscored_reason`: `few_figures`, or `short_history` if only the history is insufficient.
    """
    is_count = expr("is_additive AND value_type != 'BOOLEAN' AND month_value >= 0")
    series = stage(
        series.select(
            *_REPORT_KEY, "element_uid", "month_value", is_count.alias("is_count")
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    report_window = Window.partitionBy(*_REPORT_KEY)
    residuals = stage(
        series.filter("is_count")
        .withColumn("size", expr("log1p(nullif(month_value, 0))"))
        .withColumns(
            {
                "usual": median("size").over(series_window),
                "months": count("size").over(series_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("shift", median(expr("size - usual")).over(report_window))
        .withColumn("residual", expr("log1p(month_value) - usual - coalesce(shift, 0)"))
        .withColumn("figure_count", count("*").over(report_window))
        .filter(col("figure_count") >= min_values)
        .select(*_REPORT_KEY, "figure_count", "element_uid", "month_value", "residual")
    )
    # The mean absolute deviation is 0.8 standard deviations, and is more robust to data entry errors.
    element_stats = residuals.groupBy("element_uid").agg(
        expr(
            f"greatest(avg(IF(month_value > 0, abs(residual), NULL)) / 0.8, {_MIN_SCALE}) AS scale"
        ),
        expr("avg(int(month_value = 0)) AS zero_share"),
    )
    # Sporadic zeros are common, so cap a zero's score based on the element's zero frequency.
    value_score = expr(
        "least(pow(residual / scale, 2), IF(month_value = 0, -2 * ln(zero_share), NULL))"
    )
    report_scores = stage(
        skew_aware_join(residuals, stage(element_stats), ["element_uid"])
        .withColumn("surprise", value_score)
        .groupBy(*_REPORT_KEY, "figure_count")
        .agg(
            expr("round(sqrt(avg(surprise)), 3) AS unusual_score"),
            F.max(struct("surprise", "element_uid", "month_value", "residual")).alias(
                "worst"
            ),
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.element_uid AS worst_element_uid",
            "worst.month_value AS worst_value",
            "greatest(expm1(log1p(worst.month_value) - worst.residual), 0) AS expected_value",
        )
    )
    ranked = with_rank(
        report_scores, "period_start", col("unusual_score"), "unusual_rank"
    )
    unscored_reason = when(col("counts") < min_values, "few_figures").otherwise(
        "short_history"
    )
    all_reports = (
        series.groupBy(*_REPORT_KEY)
        .agg(count_if("is_count").alias("counts"))
        .join(ranked, _REPORT_KEY, "left")
    )
    return all_reports.withColumn(
        "unscored_reason", when(col("unusual_score").isNull(), unscored_reason)
    ).drop("counts")
