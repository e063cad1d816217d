"""Loading the feed's tables from a folder of Parquet files.

The feed's raw inputs (topic messages, spool lines, ledgers, curated lines and
monitor checks) can be kept as Parquet tables, one ``<name>.parquet`` per
table, in one folder. Jobs take the folder as an argument.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "source_records", "topic_messages", "landed_lines", "publish_ledger",
    "processed_ledger", "curated_lines", "monitor_ticks",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Ledger stamps, day keys and message times are UTC: pin the session clock."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter push-down."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def load_table_if_any(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """Read one table; a table that does not exist reads as empty. Any other failure is raised."""
    try:
        return load_table(spark, tables_dir, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
