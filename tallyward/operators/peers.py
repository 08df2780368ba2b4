"""Benchmark each facility's workload against facilities in the same unit group and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, expr, substring

from tallyward.functions import periods
from tallyward.model import SERIES_KEY
from tallyward.operators import hierarchy
from tallyward.operators.sequences import with_predecessors
from tallyward.operators.series import join_country_names
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import stage

_PEER_GROUP_KEY = ["group_uid", "element_uid", "year_label", "country_name"]


def compute_peer_benchmark(series: DataFrame, units: DataFrame) -> DataFrame:
    """Rank each facility's monthly mean per additive element and year within each of its peer groups.

    `peer_percentile` counts tied peers (means equal to six decimals) as half below. The median and percentile
    are exact and derived from row positions ordered by mean, so no task has to hold a whole peer group.
    """
    year = substring(periods.year_month("period_start"), 1, 4).alias("year_label")
    means = (
        series.filter("is_additive")
        .groupBy(*SERIES_KEY, year)
        .agg(avg("month_value").alias("monthly_mean"))
    )
    memberships = hierarchy.facilities(units).select(
        "unit_uid", explode("unit_groups.uid").alias("group_uid")
    )
    members = join_country_names(means, units).join(
        broadcast_if_small(memberships.dropna().distinct()), "unit_uid"
    )
    members = stage(members.select("unit_uid", *_PEER_GROUP_KEY, "monthly_mean"))
    ranked = with_predecessors(members, _PEER_GROUP_KEY, [], "monthly_mean", depth=0)
    ranked = stage(
        ranked.withColumnRenamed("sequence_length", "peer_count").withColumn(
            "tier", F.round("monthly_mean", 6)
        )
    )

    median_rows = ranked.filter("2 * position BETWEEN peer_count AND peer_count + 2")
    medians = stage(
        median_rows.groupBy(*_PEER_GROUP_KEY).agg(
            avg("monthly_mean").alias("peer_median")
        )
    )
    tier_ranks = ranked.groupBy(*_PEER_GROUP_KEY, "tier").agg(
        expr("(min(position) - 1 + max(position)) / 2 AS below")
    )
    joined = skew_aware_join(
        skew_aware_join(ranked, medians, _PEER_GROUP_KEY),
        tier_ranks,
        [*_PEER_GROUP_KEY, "tier"],
    )
    return joined.selectExpr(
        *members.columns,
        "peer_count",
        "peer_median",
        "100 * below / peer_count AS peer_percentile"
    )
