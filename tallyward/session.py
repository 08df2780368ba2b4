"""Build a Spark session with this library's recommended settings. Any other session also works."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master comes from `spark-submit` unless set in `settings`."""
    return (
        SparkSession.builder.appName("tallyward")
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )
