"""Ledger line format and the compact timestamps it carries.

A publish ledger line reads ``[id]=<id>:<status>:<yyyyMMddHHmmss>``. Ids may
contain ':', so a line is matched from the right: the stamp is the final 14
digits and the status the colon-free field before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_FORMAT = "yyyyMMddHHmmss"
DAY_FORMAT = "yyyyMMdd"

# A whole ledger line: '[id]=' prefix, id (may hold ':'), status, 14-digit stamp.
LEDGER_LINE_PATTERN = r"(?s)\A\[id\]=(.*):([^:]*):([0-9]{14})\z"

# Ids the publisher writes when a record had none.
MISSING_IDS = ("None", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_timestamp(ts) -> Column:
    """A timestamp as the 14-digit stamp ``yyyyMMddHHmmss`` (session time zone)."""
    return F.date_format(_col(ts), COMPACT_FORMAT)


def parse_compact(c) -> Column:
    """A 14-digit stamp back to a timestamp; null when it names no real time."""
    return F.try_to_timestamp(_col(c), F.lit(COMPACT_FORMAT))


def day_key(ts) -> Column:
    """The ``yyyyMMdd`` day of a timestamp."""
    return F.date_format(_col(ts), DAY_FORMAT)


def age_seconds(ts, as_of) -> Column:
    """Whole seconds from ``ts`` to ``as_of``, each cut to the second; signed."""
    return F.unix_seconds(_col(as_of)) - F.unix_seconds(_col(ts))


def strip_one_cr(c) -> Column:
    """Drop one trailing carriage return left by a Windows line ending."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def format_ledger_line(id_col, status, ts) -> Column:
    """Render ``[id]=<id>:<status>:<stamp>``; a null id is written as empty text."""
    return F.concat(F.lit("[id]="), F.coalesce(_col(id_col).cast("string"), F.lit("")),
                    F.lit(":"), _col(status), F.lit(":"), compact_timestamp(ts))


def parse_ledger_line(c) -> Column:
    """Split a ledger line into a struct of ``id``, ``status`` and ``published_at``.

    A line that is not shaped like a ledger record gives three nulls; an id of
    'None' or empty gives a null id. The caller drops the trailing carriage
    return first (see :func:`strip_one_cr`). One pattern check per line; the
    fields are then cut out by position: the stamp is the last 14 characters,
    the status follows the last ':' before it, the id is everything between
    '[id]=' and the status.
    """
    c = _col(c)
    ok = c.rlike(LEDGER_LINE_PATTERN)
    stamp = F.substring(c, -14, 14)
    body = F.substring(c, F.lit(6), F.length(c) - 20)  # '<id>:<status>'
    status = F.substring_index(body, ":", -1)
    raw_id = F.substring(body, F.lit(1), F.length(body) - F.length(status) - 1)
    return F.struct(
        F.when(ok & ~raw_id.isin(*MISSING_IDS), raw_id).alias("id"),
        F.when(ok, status).alias("status"),
        F.when(ok, parse_compact(stamp)).alias("published_at"),
    )
