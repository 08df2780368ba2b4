"""Write exports as JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    from_json,
    lit,
    md5,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyward.functions import stamps
from tallyward.model import OBSERVATION_KEY
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage
from tallyward.runtime.settings import concurrent_output_writers
from tallyward.sources.export_folder import describe_files
from tallyward.sources.exports import ENTRY_LAYOUT, flatten_entries
from tallyward.stores.folder import OutputFolder

_PARTITION_COLUMNS = ["country_name", "year_month"]


def write_export_files(
    value_files: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite `folder` with one file per `json_text` row."""
    writer = (
        value_files.select(*partition_by, "json_text")
        .write.partitionBy(*partition_by)
        .mode("overwrite")
    )
    writer.options(maxRecordsPerFile=1, partitionOverwriteMode="static").text(folder)


def write_export_lines(
    value_files: DataFrame,
    folder: str,
    exports_per_file: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite `folder` with compressed JSON Lines files of up to `exports_per_file` exports each.

    Line breaks within an export are replaced with tabs. JSON treats both as whitespace between values and forbids
    both inside a string, so the replacement does not affect whether an export is valid.
    """
    json_line = expr(
        r"replace(replace(json_text, '\n', '\t'), '\r', '\t') AS json_text"
    )
    writer = (
        value_files.select(*partition_by, json_line)
        .write.partitionBy(*partition_by)
        .mode("overwrite")
    )
    with concurrent_output_writers(value_files.sparkSession):
        writer.options(
            maxRecordsPerFile=exports_per_file, partitionOverwriteMode="static"
        ).text(folder, compression="snappy")


class ValueExports:
    """The `value_exports` dataset: nested JSON files partitioned by country and month.

    Each file also stores its `country` and `month`, because not every country name is valid in a partition path.
    """

    def __init__(self, output: OutputFolder):
        self.spark = output.spark
        self.path = output.path("value_exports")

    def write(
        self,
        values: DataFrame,
        entries_per_file: int = 10_000,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the dataset with `values` (one row per observation), splitting large partitions into multiple files.

        `partitioned_by` lists the columns that `values` is already partitioned by, so it can be written without a shuffle.
        """
        fields = [
            col(name).alias(ENTRY_LAYOUT.columns[name][0])
            for name in (*OBSERVATION_KEY, "raw_value")
        ]
        last_updated = stamps.format_utc_timestamp("updated_at").alias(
            ENTRY_LAYOUT.columns["last_updated"][0]
        )
        entries = values.select(
            struct(*_PARTITION_COLUMNS).alias("group"),
            struct(*fields, last_updated).alias("entry"),
            *partitioned_by,
        )
        documents = (
            _with_file_number(entries, entries_per_file, partitioned_by)
            .groupBy("group", "file", *partitioned_by)
            .agg(sort_array(collect_list("entry")).alias(ENTRY_LAYOUT.array))
            .selectExpr(
                "group.country_name AS country",
                "group.year_month AS month",
                ENTRY_LAYOUT.array,
            )
        )
        country_slug = regexp_replace(substring("country", 1, 40), "[^A-Za-z0-9]", "_")
        partition_exprs = {
            "country_key": concat(country_slug, lit("-"), md5("country")),
            "year_month": col("month"),
        }
        writer = (
            documents.withColumns(partition_exprs)
            .write.partitionBy(*partition_exprs)
            .mode("overwrite")
        )
        writer.options(maxRecordsPerFile=1, partitionOverwriteMode="static").json(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all entries with the standard export parser, adding the country and month from each file's header."""
        value_files = describe_files(
            self.spark.read.text(self.path, wholetext=True, recursiveFileLookup=True)
        )
        header = from_json("json_text", "country STRING, month STRING")
        entries = flatten_entries(value_files.withColumn("header", header))
        return entries.withColumns(
            dict(zip(_PARTITION_COLUMNS, (col("header.country"), col("header.month"))))
        ).drop("header")


def _with_file_number(
    df: DataFrame, entries_per_file: int, partitioned_by: Sequence[str]
) -> DataFrame:
    """Add a `file` number that splits each group into files of approximately `entries_per_file` entries."""
    if partitioned_by:
        group_window = Window.partitionBy(xxhash64("group"), *partitioned_by).orderBy(
            xxhash64("entry")
        )
        return df.withColumn(
            "file", ceil(row_number().over(group_window) / entries_per_file)
        )
    df = stage(df)
    file_counts = stage(
        df.groupBy("group").agg(ceil(count("*") / entries_per_file).alias("files"))
    )
    return skew_aware_join(df, file_counts, ["group"]).withColumn(
        "file", pmod(xxhash64("entry"), "files")
    )
