"""Predict late reports from the reporting history of each unit and its district."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, expr, lit, ln

from tallyward.functions import periods
from tallyward.model import GRACE_DAYS
from tallyward.operators import hierarchy, quality
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.series import monthly_window
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import stage

_FEATURES = ["own_rate", "recent_rate", "district_rate", "usual_delay"]
# Smooth with a prior of three pseudo-observations at a 10% late rate, so that units with no history can be scored.
_PRIOR_REPORTS, _PRIOR_RATE = 3, 0.1


def compute_report_delays(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per known unit and month, with the `delay` of its first edit and a `was_late` flag."""
    districts = hierarchy.get_unit_ancestors(units).selectExpr(
        "unit_uid", "coalesce(district_uid, '') AS district_uid"
    )
    return (
        quality.with_flags(filter_valid_entries(entries))
        .groupBy("unit_uid", "period_start")
        .agg(F.min("days_since_period_end").alias("delay"))
        .filter("delay IS NOT NULL")
        .join(broadcast_if_small(districts), "unit_uid")
        .withColumns(
            {
                "was_late": col("delay") > GRACE_DAYS,
                "month": periods.month_index("period_start"),
            }
        )
    )


def _log_odds(late_count: Column, report_count: Column) -> Column:
    late_count = coalesce(late_count, lit(0)) + _PRIOR_RATE * _PRIOR_REPORTS
    return ln(
        late_count / (coalesce(report_count, lit(0)) + _PRIOR_REPORTS - late_count)
    )


def _with_features(reports: DataFrame) -> DataFrame:
    """Add the model features. Every window frame ends at the previous month to prevent target leakage."""
    history_window = monthly_window("unit_uid").rangeBetween(
        Window.unboundedPreceding, -1
    )
    recent_window = monthly_window("unit_uid").rangeBetween(-4, -1)
    district_window = monthly_window("district_uid").rangeBetween(
        Window.unboundedPreceding, -1
    )
    late_count = count_if("was_late")
    report_count = count("*")
    district_rates = (
        reports.groupBy("district_uid", "month")
        .agg(late_count.alias("late"), report_count.alias("reports"))
        .withColumn(
            "district_rate",
            _log_odds(
                *(F.sum(name).over(district_window) for name in ("late", "reports"))
            ),
        )
    )
    normalized_delay = expr(f"greatest(0, least(delay / {GRACE_DAYS}, 1))")
    unit_features = {
        "own_rate": _log_odds(
            late_count.over(history_window), report_count.over(history_window)
        ),
        "recent_rate": _log_odds(
            late_count.over(recent_window), report_count.over(recent_window)
        ),
        "usual_delay": _log_odds(
            F.sum(normalized_delay).over(history_window),
            report_count.over(history_window),
        ),
    }
    return skew_aware_join(
        reports.withColumns(unit_features), district_rates, ["district_uid", "month"]
    )


def _fit_lateness_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return the log odds of lateness; fall back to `own_rate` if a class is absent.

    Reports with the same rounded features are aggregated into weighted examples to keep training iterations cheap.
    """
    rounded_features = [F.round(name, 1).alias(name) for name in _FEATURES]
    examples = stage(
        training.groupBy(
            col("was_late").cast("double").alias("label"), *rounded_features
        ).count()
    )
    if examples.select("label").distinct().count() < 2:
        return col("own_rate")
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(vectors)
    terms = [
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def predict_late_reports(
    entries: DataFrame, units: DataFrame, start: date
) -> DataFrame:
    """Train on reports for months before `start`, and predict `late_probability` for reports from `start` onward."""
    reports = _with_features(stage(compute_report_delays(entries, units)))
    log_odds = _fit_lateness_model(reports.filter(col("period_start") < start))
    return reports.filter(col("period_start") >= start).select(
        "unit_uid",
        "period_start",
        "was_late",
        (1 / (1 + exp(-log_odds))).alias("late_probability"),
    )
