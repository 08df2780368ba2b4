"""Array expressions that scale near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda, it would be evaluated for every element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array (e.g. running sum or maximum), doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda item, i: when(
                i >= stride, combine(get(acc, i - stride), item)
            ).otherwise(item),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda power: F.pow(2, power).cast("int")),
            items,
            scan_step,
        )

    return bind_once(values, scan)
