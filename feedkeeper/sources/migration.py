"""Moving curated JSON lines into one typed table, without losing what shares a line or has another shape."""

from __future__ import annotations

import json

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.cleansing import normalize_date, sanitize_ipv4, title_case
from feedkeeper.functions.text import json_field, parse_json_object
from feedkeeper.schemas import string_struct
from feedkeeper.sources.curated import record_lines

_EITHER_SHAPE = string_struct(("id", "first_name", "last_name", "email", "gender", "Country", "country", "Date", "date", "ip_address"))
TYPED_RECORD = ("file_name string, line_no long, record_no int, id string, first_name string, last_name string, "
                "email string, gender string, country string, date date, ip_address string, load_day string")


def split_objects(c) -> Column:
    """The JSON objects that follow one another in a text, and the ``rest`` from where reading stopped.

    White space may stand around the objects, and commas after them. No built-in
    function finds where a nested object ends, so this runs in Arrow batches.
    """
    @F.pandas_udf("objects array<string>, rest string")
    def split(texts: pd.Series) -> pd.DataFrame:
        def refuse(constant):
            raise ValueError(f"{constant} is not JSON")

        # Numbers stay text: they are only skipped here, whatever their length.
        decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=refuse)
        found = []
        for text in texts:
            objects, rest = [], (text or "").lstrip(" \t\r\n")
            while rest.startswith("{"):
                try:
                    end = decoder.raw_decode(rest)[1]
                except (ValueError, RecursionError):
                    break
                objects.append(rest[:end])
                rest = rest[end:].lstrip(" \t\r\n,")
            found.append((objects, rest or None))
        return pd.DataFrame(found, columns=["objects", "rest"])

    return split(c)


def typed_records(pieces: DataFrame) -> DataFrame:
    """One typed row per object of ``pieces`` (lines with their ``split``)."""
    def field(name):
        return json_field("_json", _EITHER_SHAPE, name)

    objects = pieces.select("load_day", "file_name", "line_no", F.posexplode("split.objects").alias("_place", "_text"))
    parsed = objects.withColumn("_json", parse_json_object("_text", _EITHER_SHAPE))
    iso = F.when(field("Date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(field("Date"), "yyyy-MM-dd"))
    return parsed.select(
        "load_day", "file_name", "line_no", (F.col("_place") + 1).alias("record_no"),
        *[field(name).alias(name) for name in ("id", "first_name", "last_name", "email", "gender")],
        title_case(F.coalesce(field("Country"), field("country"))).alias("country"),
        F.coalesce(iso, normalize_date(field("date")).cast("date")).alias("date"),
        sanitize_ipv4(field("ip_address")).alias("ip_address"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Curated lines with their day and their text split into objects."""
    return record_lines(lines).select("load_day", "file_name", "line_no", split_objects("line").alias("split"))


def migrate_curated(lines: DataFrame, table: str, unread: str) -> DataFrame:
    """Write the records of curated lines to ``table``, by day; returns the table.

    Days with records in ``lines`` are replaced, others stay. Text that is not
    a JSON object goes to the new folder ``unread``, with its file and line.
    """
    pieces = split_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (typed_records(pieces).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_day").parquet(table))
        (pieces.where("split.rest is not null").select("load_day", "file_name", "line_no", F.col("split.rest").alias("text"))
         .write.parquet(unread))
    finally:
        pieces.unpersist()
    columns = ["load_day", *[c for c in typed_records(pieces).columns if c != "load_day"]]
    return lines.sparkSession.read.schema(TYPED_RECORD).parquet(table).select(*columns)
