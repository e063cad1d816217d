"""Erasing customers from every store of the feed, without touching anybody else's records.

A line may hold several records, or text that can't be read. So each line is cut
into segments, one per record, that together are exactly its text. Erasing leaves
out the segments of the given customers and keeps all others as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.ledger import parse_ledger_line, strip_one_cr
from feedkeeper.sources.ledger import processed_id

Given = Callable[[Column], Column]  # Tells whether an id, as text, is one of those to erase.

SEGMENTS = "array<struct<record: boolean, id: string, text: string>>"
WORD = r"[\p{L}\p{N}]+"


def json_segments(column: str) -> Column:
    """A text cut before each JSON object and after the last: whether it is a record, its id, and its text.

    White space before an object and white space and commas after it belong to
    it. Text from the first place on that is no object is one segment.
    """
    @F.pandas_udf(SEGMENTS)
    def cut(texts: pd.Series) -> pd.Series:
        def refuse(constant):
            raise ValueError(f"{constant} is not JSON")

        decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=refuse)
        rows = []
        for text in texts:
            segments, start, text = [], 0, text or ""
            while True:
                begin = start + len(text[start:]) - len(text[start:].lstrip(" \t\r\n"))
                try:
                    value, end = decoder.raw_decode(text, begin) if text[begin:begin + 1] == "{" else (None, start)
                except (ValueError, RecursionError):
                    value = None
                if value is None:
                    break
                end = len(text) - len(text[end:].lstrip(" \t\r\n,"))
                known = value.get("id")
                segments.append({"record": True, "id": known if isinstance(known, str) else None, "text": text[start:end]})
                start = end
            if start < len(text):
                segments.append({"record": False, "id": None, "text": text[start:]})
            rows.append(segments)
        return pd.Series(rows)

    return cut(column)


def whole_line(identity: Column, line: Column) -> Column:
    """The segments of a line that is one record."""
    return F.array(F.struct(F.lit(True).alias("record"), identity.alias("id"), line.alias("text")))


#: For each store: the file's name, the position in it, and the segments of a line or record.
STORES: dict[str, tuple[Callable[[], Column], str, Callable[[], Column]]] = {
    "source_records": (lambda: F.col("source_file"), "pos", lambda: whole_line(F.col("id").cast("string"), F.lit(""))),
    "landed_lines": (lambda: F.col("spool_file"), "line_no", lambda: json_segments("line")),
    "publish_ledger": (lambda: F.concat_ws("/", "host", "ledger_file"), "line_no",
                       lambda: whole_line(parse_ledger_line(strip_one_cr(F.col("line")))["id"], F.col("line"))),
    "processed_ledger": (lambda: F.concat_ws("/", "host", "processed_file"), "line_no", lambda: whole_line(processed_id(), F.col("line"))),
    "curated_lines": (lambda: F.concat_ws("/", "day_dir", "file_name"), "line_no", lambda: json_segments("line")),
    "curated_stamps": (lambda: F.col("file_name"), "line_no", lambda: whole_line(F.col("id"), F.lit(""))),
}


def marked(rows: DataFrame, store: str, given: Given) -> DataFrame:
    """The store's rows as ``row``, with what erasing does to each.

    Adds store, file, position, ``removed`` and ``kept`` (numbers of records), the
    text that is left, and ``unread``: text without a record that mentions a given id.
    """
    file, position, segments = STORES[store]
    cut = rows.select(F.struct("*").alias("row"), file().alias("file"), F.col(position).cast("long").alias("position"),
                      segments().alias("segments"))

    def goes(segment: Column) -> Column:
        return segment["record"] & F.coalesce(given(segment["id"]), F.lit(False))

    def count(condition) -> Column:
        return F.size(F.filter("segments", condition)).cast("long")

    unread = F.filter("segments", lambda s: ~s["record"] & F.exists(F.regexp_extract_all(s["text"], F.lit(WORD), F.lit(0)), given))
    return cut.select(
        "row", F.lit(store).alias("store"), "file", "position", count(goes).alias("removed"),
        count(lambda s: s["record"] & ~goes(s)).alias("kept"),
        F.array_join(F.transform(F.filter("segments", lambda s: ~goes(s)), lambda s: s["text"]), "").alias("left"),
        F.get(unread, 0)["text"].alias("unread"))


def without_erased(lines: DataFrame) -> DataFrame:
    """The store's rows after erasing, from :func:`marked`: a line of which nothing is left goes, others keep their number."""
    left = lines.where((F.col("removed") == 0) | (F.trim("left") != ""))
    columns = lines.schema["row"].dataType.names
    return left.select(*[F.when(F.col("removed") > 0, F.col("left")).otherwise(F.col("row.line")).alias(name) if name == "line"
                         else F.col("row")[name].alias(name) for name in columns])
