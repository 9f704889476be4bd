"""Combined-log-format access lines: validation, fields and UTC time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.once import compute_once

# One well-formed combined-log line, single spaces only, nothing after (\z, since $ also matches before a last line break):
# ip ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "method target protocol" status bytes
# optionally followed by "referrer" "agent".  Free-text classes also exclude
# NUL, which the parser uses to separate the captured groups.
ACCESS_LINE_PATTERN = (
    r'^([^ \x00]+) ([^ \x00]+) ([^ \x00]+) '
    r'\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^ \x00]+) ([^ \x00]+) ([^ \x00]+)" ([0-9]{3}) ([0-9]+|-)'
    r'(?: "([^"\x00]*)" "([^"\x00]*)")?\z'
)
_GROUP_SEP = "\x00"
_GROUPS = _GROUP_SEP.join(f"${i}" for i in range(1, 12))

# Pattern of the bracketed time once the brackets are removed.
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Fields 3 and 4 of a space-split line, joined back, must look like this.
CLF_TIME_FIELDS = r"^\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]\z"


def clf_time_utc(text: Column) -> Column:
    """Parse ``dd/Mon/yyyy:HH:MM:SS +hhmm`` into a UTC timestamp, null if invalid."""
    return F.try_to_timestamp(text, F.lit(CLF_TIME_FORMAT))


def clf_time_from_fields(fields: Column) -> Column:
    """UTC time from fields 3 and 4 of a space-split access line, else null."""
    joined = F.concat_ws(" ", F.get(fields, 3), F.get(fields, 4))
    return F.when(
        joined.rlike(CLF_TIME_FIELDS),
        clf_time_utc(F.substring(joined, 2, 26)),
    )


HIT_FIELDS = [
    "valid", "client_ip", "user_name", "ts", "method", "target", "protocol",
    "status", "bytes", "referrer", "agent",
]


def parse_access_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed fields of well-formed access lines to ``df``.

    Adds ``valid`` (false when the line does not match
    :data:`ACCESS_LINE_PATTERN` or its time is not a real date) and
    ``client_ip, user_name, ts, method, target, protocol, status, bytes,
    referrer, agent``, all null on invalid lines.  The pattern runs once per
    line: it rewrites a matching line into its eleven groups separated by
    NUL (a line that does not match comes back unchanged); the rewrite, its
    split and the time are each computed once per line, even under filters.
    """
    keep = [c for c in df.columns]
    rewritten = F.regexp_replace(F.col(line), ACCESS_LINE_PATTERN, _GROUPS)
    step1 = compute_once(df, _r=rewritten)
    matched = F.coalesce(F.col("_r") != F.col(line), F.lit(False))
    step2 = compute_once(step1, _g=F.when(matched, F.split(F.col("_r"), _GROUP_SEP, -1)))

    def g(i: int) -> Column:
        return F.get(F.col("_g"), i - 1)

    step3 = compute_once(step2, _ts=clf_time_utc(g(4)))
    valid = F.col("_ts").isNotNull()
    has_tail = F.col(line).endswith('"')

    def k(c: Column) -> Column:
        return F.when(valid, c)

    return step3.select(
        *keep,
        valid.alias("valid"),
        k(g(1)).alias("client_ip"),
        k(g(3)).alias("user_name"),
        F.col("_ts").alias("ts"),
        k(g(5)).alias("method"),
        k(g(6)).alias("target"),
        k(g(7)).alias("protocol"),
        k(g(8).try_cast("int")).alias("status"),
        k(F.when(g(9) != "-", g(9).try_cast("bigint"))).alias("bytes"),
        k(F.when(has_tail, g(10))).alias("referrer"),
        k(F.when(has_tail, g(11))).alias("agent"),
    )
