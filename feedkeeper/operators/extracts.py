"""Day extracts and batch previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.session import stored
from feedkeeper.sources.lines import number_split_rows


def consolidate(spark: SparkSession, lines: DataFrame, out_dir: str, day_col: str = "load_day",
                order_cols=("file_name", "line_no")) -> DataFrame:
    """Concatenate each day's lines into that day's extract folder, replacing it.

    Lines are written unchanged (duplicates, malformed and raw-shaped lines
    included) as text under ``<out_dir>/load_day=<day>/``, in file then line
    order: the data is range-partitioned on the day and order, so part files
    follow one another in order and a large day is written by many tasks.
    Only the days present in ``lines`` are replaced; other days' extracts stay.
    Returns the lines read back from the extracts, with the place each came from.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()  # the task's number, then the row's number in it
    ordered = stored(lines.select(day_col, *order_cols, "line").repartitionByRange(n, day_col, *order_cols)
                     .sortWithinPartitions(day_col, *order_cols).withColumn("_place", place))
    (ordered.sortWithinPartitions(day_col, "_place").select("line", day_col).write.partitionBy(day_col)
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").text(out_dir))

    # A task writes one file a day, named by its number.
    sources = ordered.select(day_col, *order_cols, "_place", F.shiftright("_place", 33).alias("_part"))
    firsts = sources.groupBy("_part", F.col(day_col).alias("_day")).agg(F.min("_place").alias("_first"))
    same_day = F.col(day_col).eqNullSafe(F.col("_day"))
    sources = sources.join(firsts, "_part").where(same_day).withColumn("_line", F.col("_place") - F.col("_first") + 1)
    # One row per day; the other days' extracts are not read.
    days = [row[0] for row in firsts.select("_day").distinct().collect()]
    just_written = F.coalesce(F.col(day_col).isin([day for day in days if day is not None]), F.lit(None in days))
    written = spark.read.option("lineSep", "\n").schema(f"value string, {day_col} string").text(out_dir).where(just_written).select(
        F.col(day_col).alias("_in"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row"))
    extracts = number_split_rows(written).select(
        "_in", "line", F.regexp_extract("file_path", "/part-([0-9]+)[^/]*$", 1).cast("long").alias("_from"), "line_no")
    extracts = extracts.withColumnRenamed("line_no", "_number")
    found = (F.col("_part") == F.col("_from")) & (F.col("_line") == F.col("_number")) & F.col("_day").eqNullSafe(F.col("_in"))
    return sources.join(extracts, found).select(day_col, *order_cols, "line")


def extract_checksums(lines: DataFrame, day_col: str = "load_day") -> DataFrame:
    """(day, lines, content_hash). Equal lines count each time; their order doesn't matter.

    The hash adds up two independent hashes of every line, so it can be merged
    from partial sums, and another copy of a line changes it.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy(day_col).agg(F.count("*").alias("lines"), F.md5(F.concat_ws(":", *sums)).alias("content_hash"))


def preview(df: DataFrame, n: int = 20, order=("spool_file", "line_no")) -> DataFrame:
    """The first ``n`` rows in a fixed order: a top-n, planned as one sorted limit."""
    return df.orderBy(*order).limit(n)
