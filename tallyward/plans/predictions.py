"""Machine learning jobs. The default dates leave a holdout period long enough to evaluate each model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyward.learning import followup, lateness, report_mix, seasonal, segments
from tallyward.model import OBSERVATION_KEY
from tallyward.operators.series import compute_district_totals
from tallyward.plans.trends import build_monthly_series
from tallyward.sources.tables import Tables


def forecast_district_volumes(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 4, 1)
) -> DataFrame:
    """Forecast each district's service volumes for six months from `start_date`, for supply planning."""
    tables = Tables(spark, data_dir)
    return seasonal.forecast_totals(
        compute_district_totals(build_monthly_series(tables), tables.units), start_date
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values for the months that facilities did not report.

    Every tenth month of each unit is held out and imputed as well, to evaluate the model's accuracy.
    """
    is_holdout = expr(
        "(12 * year(period_start) + month(period_start) + ascii(right(unit_uid, 1))) % 10 = 0"
    )
    return seasonal.impute_values(
        build_monthly_series(Tables(spark, data_dir)), is_holdout
    )


def predict_late_reports(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Score how likely each report from `start_date` onward is to be late, so supervisors can prioritize reminders."""
    tables = Tables(spark, data_dir)
    return lateness.predict_late_reports(tables.entries, tables.units, start_date)


def predict_followup(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Score how likely each entry received from `start_date` onward is to need follow-up, based on earlier flags."""
    tables = Tables(spark, data_dir)
    scored = followup.score_entries(tables.entries, tables.elements, start_date)
    return scored.select(
        *OBSERVATION_KEY, "raw_value", "received_on", "followup", "followup_score"
    )


def facility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into five segments by their reporting behaviour."""
    tables = Tables(spark, data_dir)
    return segments.cluster_facilities(tables.entries, tables.units)


def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's reports by their deviation from the facility's usual indicator mix."""
    return report_mix.score_report_anomalies(
        build_monthly_series(Tables(spark, data_dir))
    )
