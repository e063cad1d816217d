"""Publish and processed ledgers: parsing, reading and writing.

A ledger is held as lines (``host``, file name, ``line_no``, ``line``), whether
those come from a Parquet table of lines or from text files read with
:func:`feedkeeper.sources.lines.read_lines`. Parsing is pure column work, so
every host and day is parsed in parallel.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.ledger import (
    format_ledger_line,
    parse_ledger_line,
    strip_one_cr,
)
from feedkeeper.sources.lines import number_in_order, number_split_rows, read_lines, text_rows

PROCESSED_HEADER = "ID:STATUS:TIMESTAMP"


def parse_publish_ledger(lines: DataFrame, file_col: str = "ledger_file", keep_blank: bool = False) -> DataFrame:
    """Ledger lines to ``host, load_day, seq, id, status, published_at``.

    Empty lines (after one trailing carriage return is dropped) are skipped;
    malformed lines, such as one cut off by a crash, give null fields. The day
    is the first eight characters of the ledger file name and ``seq`` is the
    line number. ``keep_blank`` keeps empty lines, with null fields, so that
    hosts and days without any record can be seen.
    """
    text = strip_one_cr(F.col("line"))
    parsed = parse_ledger_line(text)
    return (lines.where(F.lit(keep_blank) | (text != ""))
                 .select("host",
                         F.substring(file_col, 1, 8).alias("load_day"),
                         F.col("line_no").cast("long").alias("seq"),
                         parsed["id"].alias("id"),
                         parsed["status"].alias("status"),
                         parsed["published_at"].alias("published_at")))


def _is_processed_record() -> Column:
    line = F.col("line")
    return (F.col("line_no") != 1) & (line != "") & (line != PROCESSED_HEADER)


def processed_id() -> Column:
    """The id of a processed-ledger line; null where there is none."""
    first = F.get(F.split("line", ":", -1), 0)
    return F.when(_is_processed_record() & (first != ""), first)


def processed_lines(lines: DataFrame, file_col: str = "processed_file") -> DataFrame:
    """All processed-ledger lines split on ':' with an ``is_record`` flag.

    Line 1 of each file is the header; empty lines and repeated headers are not
    records. Keeping non-records lets a caller see days whose file holds no
    record at all.
    """
    parts = F.split(F.col("line"), ":", -1)
    is_record = _is_processed_record()
    return lines.select(
        "host",
        F.substring(file_col, 1, 8).alias("load_day"),
        F.col("line_no").cast("long").alias("line_no"),
        processed_id().alias("id"),
        F.when(is_record, F.get(parts, 1)).alias("status"),
        F.when(is_record, F.get(parts, 2)).alias("processed_stamp"),
        is_record.alias("is_record"),
    )


def read_processed_ledger(lines: DataFrame, file_col: str = "processed_file") -> DataFrame:
    """Processed-ledger records: ``host, load_day, line_no, id, status, processed_stamp``."""
    return processed_lines(lines, file_col).where("is_record").drop("is_record")


def processed_ledger_lines_from_files(spark: SparkSession, path: str,
                                      host: str | None = None) -> DataFrame:
    """Read ``<yyyyMMdd>_Processed.dat`` files as lines; a missing ledger reads as empty.

    Only a missing path is treated as empty; any other failure is raised.
    """
    try:
        lines = read_lines(spark, path, path_glob="*_Processed.dat", recursive=True)
        lines.schema  # resolve the path now
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], "host string, processed_file string, line_no long, line string")
    host_col = F.lit(host) if host is not None else F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1)
    return lines.select(host_col.alias("host"), F.col("file_name").alias("processed_file"),
                        "line_no", "line")


def publish_ledger_lines_from_files(spark: SparkSession, path: str,
                                    host: str | None = None) -> DataFrame:
    """Read ``<yyyyMMdd>_WAL.dat`` files as ledger lines (host, ledger_file, line_no, line).

    The host is the name of the folder holding each file unless given.
    """
    lines = read_lines(spark, path, path_glob="*_WAL.dat", recursive=True)
    host_col = F.lit(host) if host is not None else F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1)
    return lines.select(host_col.alias("host"), F.col("file_name").alias("ledger_file"),
                        "line_no", "line")


def ledger_outcome_lines(outcomes: DataFrame, id_col: str = "id", status_col: str = "status",
                         ts_col: str = "published_at") -> DataFrame:
    """Outcomes to ledger text: adds ``ledger_line``."""
    return outcomes.withColumn("ledger_line", format_ledger_line(id_col, status_col, ts_col))


def write_ledger(outcomes: DataFrame, path: str, replace_days: bool = True) -> None:
    """Write ledger lines as text, one folder per producer host and day.

    ``outcomes`` needs ``host``, ``load_day`` and ``ledger_line``, in ledger
    order within each host and day (see :func:`ledger_order`): part files are
    named in partition order, so reading a day's files by name and then by line
    gives the records back in order. With ``replace_days`` the host-days
    present in ``outcomes`` replace their old folders and every other folder is
    left alone; an empty write changes nothing.
    """
    writer = outcomes.select("ledger_line", "host", "load_day").write.partitionBy("host", "load_day")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.text(path)


def ledger_order(outcomes: DataFrame, order_cols) -> DataFrame:
    """Range-partition and sort outcomes so each host-day is written in ``order_cols`` order.

    The explicit sort on host and day first means the writer needs no sort of
    its own that could reorder records within a day.
    """
    n = int(outcomes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["host", "load_day", *order_cols]
    return outcomes.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def read_ledger_store(spark: SparkSession, path: str, host: str | None = None) -> DataFrame:
    """Read a ledger written by :func:`write_ledger` as parsed rows.

    ``seq`` numbers each host-day's stored lines from 1 in file-name then line
    order, counting blank lines too, the way a single ledger file would.
    """
    rows = text_rows(spark, path, "*.txt", folder_cols=("host", "load_day"), only=None if host is None else F.col("host") == host)
    lines = number_split_rows(rows).select("host", "load_day", "file_name", "line_no", "line")
    # Part files are numbered in write order; the number is zero-padded to five
    # digits only, so order by its value (then name), not by the name alone.
    part = F.regexp_extract("file_name", r"^part-([0-9]+)", 1)
    lines = lines.withColumn("_file_order", F.concat(F.lpad(part, 20, "0"), F.col("file_name")))
    # A file's line count is its greatest line number; days are numbered across
    # their files in that order without moving any line.
    numbered = number_in_order(lines, ["host", "load_day"], "_file_order", "line_no", "seq")
    text = strip_one_cr(F.col("line"))
    parsed = parse_ledger_line(text)
    return (numbered.where(text != "")
                    .select("host", "load_day", "seq",
                            parsed["id"].alias("id"), parsed["status"].alias("status"),
                            parsed["published_at"].alias("published_at")))
