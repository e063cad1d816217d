"""An archive of typed records in which looking up a customer and looking up a day both open few files.

Sorting by one of them would spread the other over all files. Here the records are
cut by day first and by customer within each cut, like the squares of a grid: a
customer's records lie in one column of the grid, a day's in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.session import stored
from feedkeeper.sources.lines import as_written

FILES = 64
POSITION = ("load_day", "file_name", "line_no", "record_no")


def write_archive(records: DataFrame, folder: str, files: int = FILES) -> None:
    """Write ``records`` as about ``files`` Parquet files, with a table of what each holds.

    Cuts are chosen so that files are of similar size. A day or customer with a
    large share of all records is spread over several files.
    """
    rows = round(files ** 0.5)
    cut = stored(records.repartitionByRange(rows, "load_day", F.xxhash64("id"), *POSITION[1:])
                 .withColumn("_row", F.spark_partition_id()))
    cut.repartitionByRange(files, "_row", "id", *POSITION).drop("_row").write.parquet(f"{folder}/records")
    ranges = read_archive(records.sparkSession, folder).groupBy("archive_file").agg(
        *[bound(name).alias(f"{side}_{name}") for name in ("id", "load_day") for side, bound in (("least", F.min), ("most", F.max))])
    ranges.repartition(1).write.parquet(f"{folder}/ranges")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records, each with the name of its ``archive_file``."""
    records = spark.read.parquet(f"{folder}/records")
    return records.select("*", as_written("_metadata.file_name").alias("archive_file"))


def look_up(spark: SparkSession, folder: str, **sought: str) -> DataFrame:
    """The records with the given ``id`` or ``load_day``, or both; only files that may hold them are opened."""
    ranges, match = spark.read.parquet(f"{folder}/ranges"), F.lit(True)
    for name, value in sought.items():
        ranges = ranges.where((F.col(f"least_{name}") <= value) & (F.col(f"most_{name}") >= value))
        match = match & (F.col(name) == value)
    names = [row.archive_file for row in ranges.select("archive_file").collect()]
    if not names:
        return spark.read.parquet(f"{folder}/records").limit(0)
    return spark.read.parquet(*[f"{folder}/records/{name}" for name in names]).where(match)
