"""Curated customer records: daily folders of JSON-lines files.

Curated output lives in one folder per processing day (``CustomerData_<day>``
or ``load_day=<day>``). Only ``*.json`` files hold records; checksums,
temporary files and notes beside them are skipped. The day always comes from
the folder name, so a filter on it prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.text import is_blank, json_field, parse_json_object
from feedkeeper.schemas import CURATED_FIELDS, CURATED_RECORD, string_struct
from feedkeeper.sources.lines import read_lines

# Folder name ends in the processing day, as in CustomerData_20240301.
DAY_FROM_FOLDER = r"([0-9]{8})\z"

# Only these files hold curated records; '.JSON', '.crc', '.tmp' do not.
RECORD_FILE_SUFFIX = ".json"

_ID_COUNTRY = string_struct(("id", "Country", "country", "gender"))


def day_from_folder(c) -> Column:
    """The ``yyyyMMdd`` that ends a folder name; null when it does not end in one."""
    c = F.col(c) if isinstance(c, str) else c
    day = F.regexp_extract(c, DAY_FROM_FOLDER, 1)
    return F.when(day != "", day)


def record_lines(lines: DataFrame, day_col: str = "day_dir") -> DataFrame:
    """Keep lines of ``*.json`` files and add ``load_day`` from the folder."""
    return (lines.where(F.col("file_name").endswith(RECORD_FILE_SUFFIX))
                 .withColumn("load_day", day_from_folder(day_col)))


def extract_id_country(lines: DataFrame, day_col: str = "day_dir") -> DataFrame:
    """Every curated line's ``id``, ``country`` and ``gender``, read by key name.

    The country comes from ``Country`` when present and not null, else from
    ``country``, so raw-shaped lines left in a curated folder still count.
    Output: ``load_day, file_name, line_no, id, country, gender``.
    """
    staged = record_lines(lines, day_col).select(
        "load_day", "file_name", "line_no", parse_json_object("line", _ID_COUNTRY).alias("_json"))

    def field(name):
        return json_field("_json", _ID_COUNTRY, name)

    return staged.select("load_day", "file_name", "line_no", field("id").alias("id"),
                         F.coalesce(field("Country"), field("country")).alias("country"),
                         field("gender").alias("gender"))


def read_curated_records(lines: DataFrame, day: str | None = None,
                         day_col: str = "day_dir") -> DataFrame:
    """Curated records of one day (``yyyyMMdd``) or of all days, by field name.

    Blank lines are skipped; any other line gives one row, all null when it is
    not a JSON object. Output: ``load_day, file_name, line_no`` and the curated
    fields in curated order.
    """
    if day is not None:
        # The folder name ends in the day: a suffix test reaches the scan.
        lines = lines.where(F.col(day_col).endswith(day))
    rows = record_lines(lines, day_col)
    if day is not None:
        rows = rows.where(F.col("load_day") == day)
    staged = rows.where(~is_blank("line")).select(
        "load_day", "file_name", "line_no", parse_json_object("line", CURATED_RECORD).alias("_json"))
    return staged.select("load_day", "file_name", "line_no",
                         *[json_field("_json", CURATED_RECORD, n).alias(n) for n in CURATED_FIELDS])


def curated_lines_from_files(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Read a curated root folder as lines ``day_dir, file_name, line_no, line``.

    With a day, only that day's folder is listed. Folders may be named
    ``CustomerData_<day>`` or ``load_day=<day>``.
    """
    pattern = f"{root.rstrip('/')}/*{day or ''}" if day else f"{root.rstrip('/')}/*"
    lines = read_lines(spark, f"{pattern}/*", path_glob="*" + RECORD_FILE_SUFFIX)
    return lines.select(
        F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1).alias("day_dir"),
        "file_name", "line_no", "line")


def write_curated(records: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Append curated records as JSON lines, one folder per ``load_day``.

    Null fields are left out of each object, as a JSON writer does by default.
    By default every task writes its own files; ``files_per_day=1`` asks for a
    single file per day at the cost of a shuffle on the day.
    """
    out = records.select(*CURATED_FIELDS, "load_day")
    if files_per_day:
        out = out.repartition(files_per_day, "load_day")
    out.write.mode("append").partitionBy("load_day").json(path)


def read_curated_output(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read back what :func:`write_curated` wrote, with ``load_day`` as text."""
    schema = string_struct((*CURATED_FIELDS, "load_day"))
    df = (spark.read.schema(schema).option("pathGlobFilter", "*" + RECORD_FILE_SUFFIX)
               .json(path))
    if day is not None:
        df = df.where(F.col("load_day") == day)
    return df
