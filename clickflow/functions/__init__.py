"""Column expressions shared by the batch and streaming jobs."""

from clickflow.functions.text import split_fields, tokens, field, concat_label, decode_utf8, upper_text
from clickflow.functions.net import ipv4_to_long, is_ipv4
from clickflow.functions.weblog import parse_access_lines, ACCESS_LINE_PATTERN, HIT_FIELDS, clf_time_utc, clf_time_from_fields

__all__ = [
    "split_fields", "tokens", "field", "concat_label", "decode_utf8", "upper_text",
    "ipv4_to_long", "is_ipv4",
    "parse_access_lines", "ACCESS_LINE_PATTERN", "HIT_FIELDS", "clf_time_utc", "clf_time_from_fields",
]
