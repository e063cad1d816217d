"""Column -> Column expressions used across the feed."""

from feedkeeper.functions.cleansing import (
    IP_SENTINEL,
    IPV4_PATTERN,
    inet_aton_accepts,
    normalize_date,
    sanitize_ipv4,
    title_case,
    validate_with,
)
from feedkeeper.functions.ledger import (
    age_seconds,
    compact_timestamp,
    day_key,
    format_ledger_line,
    parse_compact,
    parse_ledger_line,
    strip_one_cr,
)
from feedkeeper.functions.text import encode_json, is_blank, parse_json_object, word_count

__all__ = [
    "IP_SENTINEL", "IPV4_PATTERN", "inet_aton_accepts", "normalize_date",
    "title_case", "validate_with", "age_seconds", "compact_timestamp", "day_key",
    "format_ledger_line", "parse_compact", "parse_ledger_line", "strip_one_cr",
    "encode_json", "is_blank", "parse_json_object", "word_count",
]
