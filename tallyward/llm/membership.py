"""Semi and anti joins that use a bitmap prefilter to avoid shuffling most wide rows.

Join keys are hashed into a bounded-size broadcast bitmap, and only rows whose bit is set go through
the exact join. At high key cardinality the bitmap saturates, and these degrade to regular joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyward.llm.columns import get_unused_column_name
from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.skew import is_small, skew_aware_join
from tallyward.runtime.scratch import stage


class KeySet:
    """Join keys from a single-column DataFrame, used to filter other DataFrames on the column of the same name."""

    def __init__(self, keys: DataFrame):
        (self.name,) = keys.columns
        self.keys = stage(keys)
        self.bitmap = KeyBitmap(self.keys, self.keys.count())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (semi join)."""
        return skew_aware_join(
            df if is_small(self.keys) else self.bitmap.likely(df),
            self.keys,
            [self.name],
            "semi",
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is null or not in the set (anti join)."""
        keys = self.keys.toDF(get_unused_column_name(df, "key"))
        join_condition = col(self.name) == col(keys.columns[0])
        if is_small(keys):
            return df.join(broadcast(keys), join_condition, "anti")
        return self.bitmap.ruled_out(df).union(
            self.bitmap.likely(df).join(keys, join_condition, "anti")
        )
