"""Column expressions that cleanse a customer record.

All three rules are built-in Spark expressions, so cleansing stays inside
whole-stage code generation; only ``validate_with`` runs Python, for callers who
bring their own predicate.
"""

from __future__ import annotations

import socket
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Replacement for an address that is not a valid dotted IPv4 address.
IP_SENTINEL = "000.00.00.000"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Exactly four decimal octets, no leading zeros, nothing before or after.
# \A and \z anchor the whole text; '$' would accept a trailing line break.
IPV4_PATTERN = r"\A" + _OCTET + r"(\." + _OCTET + r"){3}\z"

# Day-first date: day and month of one or two digits, a four-digit year.
DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    Only the space separates words, so 'guinea-bissau' becomes 'Guinea-bissau'.
    Nothing is trimmed and null stays null.
    """
    return F.initcap(_col(c))


def normalize_date(c, src: str = "d/M/yyyy", dst: str = "yyyy-MM-dd",
                   shape: str = DAY_FIRST_PATTERN) -> Column:
    """Day-first text to ISO text; null unless the whole text is a real calendar date.

    The shape check rejects two-digit years, padding and trailing text that the
    date parser alone would accept.
    """
    c = _col(c)
    return F.when(c.rlike(shape), F.date_format(F.try_to_date(c, src), dst))


def sanitize_ipv4(c, sentinel: str = IP_SENTINEL) -> Column:
    """Keep a valid dotted IPv4 address unchanged, otherwise give the sentinel.

    Null and empty text give the sentinel too.
    """
    c = _col(c)
    return F.when(c.rlike(IPV4_PATTERN), c).otherwise(F.lit(sentinel))


def inet_aton_accepts(text: str | None) -> bool:
    """The classic permissive address rule of the C library's ``inet_aton``.

    It takes one to four dotted parts in decimal, octal or hex, and ignores
    anything after white space that follows the address.
    """
    if text is None or text == "":
        return False
    try:
        socket.inet_aton(text)
        return True
    except (OSError, ValueError, UnicodeError, TypeError):
        return False


def validate_with(c, predicate: Callable[[str | None], bool] = inet_aton_accepts,
                  sentinel: str = IP_SENTINEL) -> Column:
    """Run a caller's Python predicate over a string column; failures give the sentinel.

    The predicate runs in Arrow batches (a pandas UDF). Apply it after reducing
    the column to its distinct values where possible: Python is the slow path.
    """

    @F.pandas_udf(T.BooleanType())
    def _accepts(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(None if pd.isna(v) else v)))

    c = _col(c)
    return F.when(_accepts(c), c).otherwise(F.lit(sentinel))


# The predicate runs inside Python workers: ship this module's functions by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
