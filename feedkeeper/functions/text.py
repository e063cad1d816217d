"""Text and JSON helpers for message lines.

Message lines are read as one JSON object each: the first complete object of
the line counts and anything after its closing brace is ignored, which is how a
trailing comma or a second glued record is tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes, no NaN/Infinity, no comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# A line whose first non-blank character opens an object. A byte-order mark or
# any other leading character disqualifies the line.
OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"

# Lines that hold nothing but JSON white space.
BLANK_PATTERN = r"\A[ \t\r\n\x0B\f]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for empty or white-space-only text."""
    return _col(c).rlike(BLANK_PATTERN)


def parse_json_object(c, schema: T.StructType) -> Column:
    """Read the first JSON object of a text column with a fixed schema of strings.

    Keys match exactly; unknown keys are dropped and missing keys are null; a
    number keeps its decimal text. Text that does not start with an object gives
    null. The result's fields are named by position (``_0``, ``_1``, ...) because
    keys such as ``Country`` and ``country`` would clash under Spark's
    case-insensitive column resolution; use :func:`json_field` to pick one.
    Put the result in its own column and select fields from it afterwards, so
    the text is parsed once.
    """
    c = _col(c)
    positional = T.StructType([T.StructField(f"_{i}", f.dataType, True)
                               for i, f in enumerate(schema.fields)])
    parsed = F.from_json(c, schema, STRICT_JSON).cast(positional)
    return F.when(c.rlike(OBJECT_START_PATTERN), parsed)


def json_field(parsed, schema: T.StructType, name: str) -> Column:
    """The field ``name`` of a struct made by :func:`parse_json_object`."""
    parsed = _col(parsed)
    return parsed[f"_{schema.fieldNames().index(name)}"]


def word_count(c, word: str) -> Column:
    """Case-sensitive whole-word occurrences of ``word`` in text.

    The characters either side must not be letters, digits or '_'.
    """
    quoted = word.replace("\\", "\\\\")
    for ch in ".^$*+?()[]{}|":
        quoted = quoted.replace(ch, "\\" + ch)
    pattern = r"(?<![\p{L}\p{N}_])" + quoted + r"(?![\p{L}\p{N}_])"
    return F.regexp_count(_col(c), F.lit(pattern))


def encode_json(*cols, null_fields: bool = True) -> Column:
    """A record as UTF-8 JSON bytes, keys in column order, nulls written as null."""
    options = {"ignoreNullFields": "false" if null_fields else "true"}
    return F.to_json(F.struct(*[_col(c) for c in cols]), options).cast("binary")


ESCAPE = "\x1b"


def as_one_line(text) -> Column:
    """Text without line breaks, from which :func:`from_one_line` gives the original back."""
    return F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e")), F.lit("\n"), F.lit(ESCAPE + "n"))


def from_one_line(line) -> Column:
    """The text that :func:`as_one_line` turned into ``line``."""
    return F.replace(F.replace(line, F.lit(ESCAPE + "n"), F.lit("\n")), F.lit(ESCAPE + "e"), F.lit(ESCAPE))
