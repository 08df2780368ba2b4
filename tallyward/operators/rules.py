"""Check reports against validation rules that compare two indicators as `left comparison right`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tallyward.operators.skew import skew_aware_join

# Maps each comparison operator to the values of sign(left - right) that satisfy it.
COMPARISONS = {
    "<": [-1],
    "<=": [-1, 0],
    "=": [0],
    "!=": [-1, 1],
    ">=": [0, 1],
    ">": [1],
}


def validate_rules(rules: DataFrame, elements: DataFrame) -> DataFrame:
    """Add `problems`, the names of each rule's invalid columns. Operators and element uids must match exactly."""
    checks = {"comparison": col("comparison").isin(*COMPARISONS)}
    joined = rules
    for side in ("left", "right"):
        known_uids = elements.selectExpr(
            f"element_uid AS {side}_element_uid", f"true AS {side}_is_known"
        ).distinct()
        joined = skew_aware_join(joined, known_uids, [f"{side}_element_uid"])
        checks[f"{side}_element_uid"] = col(f"{side}_is_known")
    invalid_columns = [
        when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items()
    ]
    return joined.select(
        *rules.columns, array_compact(array(*invalid_columns)).alias("problems")
    )


def find_rule_violations(
    series: DataFrame, rules: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return one row per valid rule and report that violates it, skipping reports missing either operand.

    Values less than `tolerance` apart are treated as equal. Each report's values are collected into a map,
    bounded in size by the element catalogue, to avoid a self-join on the series.
    """
    values_by_element = map_from_entries(
        collect_list(struct("element_uid", "month_value"))
    )
    reports = series.groupBy("unit_uid", "period_start").agg(
        values_by_element.alias("figures")
    )
    left_operands = reports.selectExpr(
        "*", "explode(figures) AS (left_element_uid, left_value)"
    )
    rule_inputs = skew_aware_join(left_operands, rules, ["left_element_uid"], "inner")
    rule_inputs = rule_inputs.withColumn(
        "right_value", try_element_at("figures", "right_element_uid")
    )

    are_equal = expr("left_value = right_value") | (
        expr("abs(left_value - right_value)") < tolerance
    )
    sign = when(are_equal, 0).otherwise(expr("sign(left_value - right_value)"))
    is_satisfied = coalesce(
        *(
            when(col("comparison") == operator, sign.isin(signs))
            for operator, signs in COMPARISONS.items()
        )
    )
    columns = [
        "rule_id",
        "unit_uid",
        "period_start",
        "rule_name",
        "left_value",
        "comparison",
        "right_value",
    ]
    return rule_inputs.filter(~is_satisfied).select(columns)
