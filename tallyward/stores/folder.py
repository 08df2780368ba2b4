"""An output folder of named Parquet datasets."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyward.runtime import files
from tallyward.runtime.scratch import scratch_path
from tallyward.runtime.settings import COMPRESSION, PLAIN_TIMESTAMP_ENCODING_OPTIONS
from tallyward.runtime.threads import run_concurrently

Builders = Mapping[str, Callable[[], DataFrame]]


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write `df` with `write_fn` and return the row count without an extra scan."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


class OutputFolder:
    """Stores each dataset in its own subfolder of `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, single_file: bool = False) -> DataFrame:
        """Overwrite a dataset and read it back. Empty DataFrames are written too, so no stale data remains.

        Use `single_file` for small reports that are distributed as one file.
        """
        writer = (df.repartition(1) if single_file else df).write.options(
            **PLAIN_TIMESTAMP_ENCODING_OPTIONS
        )
        writer.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_split(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: list[str],
    ) -> DataFrame:
        """Write one partition per value, `<name>/<partition_column>=<value>`, in a single pass.

        Values with no rows get an empty partition. Returns the full stored dataset, including `partition_column`.
        """
        writer = df.write.partitionBy(partition_column).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path(name))
        for partition_dir in (
            f"{name}/{partition_column}={value}" for value in partition_values
        ):
            if not files.exists(self.spark, self.path(partition_dir)):
                self.write(partition_dir, df.drop(partition_column).limit(0))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def empty(self, name: str) -> None:
        """Truncate a dataset, preserving its schema. Does nothing if it has no Parquet files."""
        if any(
            file_name.endswith(".parquet")
            for file_name in files.list_names(self.spark, self.path(name))
        ):
            self.write(name, self.spark.read.schema(self.read(name).schema).parquet())

    def write_all(self, builders: Builders) -> dict[str, DataFrame]:
        """Build and write independent datasets concurrently, and return the stored DataFrames by name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_write, name) for name in builders]
                ),
            )
        )
