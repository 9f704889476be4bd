"""IPv4 address functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of 1 to 3 ASCII digits; leading zeros allowed.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets(c: Column) -> list[Column]:
    parts = F.split(c, r"\.")
    return [F.get(parts, i).try_cast("bigint") for i in range(4)]


def is_ipv4(c: Column | str) -> Column:
    """True for a dotted IPv4 address whose four groups are at most 255."""
    c = _col(c)
    return F.coalesce(c.rlike(IPV4_SHAPE) & (F.greatest(*_octets(c)) <= 255), F.lit(False))


def ipv4_to_long(c: Column | str) -> Column:
    """Unsigned big-endian number of a dotted IPv4 address, else null.

    ``1.0.63.255`` is 16793599 and ``255.255.255.255`` is 4294967295; the sum
    is built in BIGINT so addresses above 2^31 stay positive.  Anything that is
    not exactly four groups of 1-3 digits each at most 255 gives null.
    """
    c = _col(c)
    a, b, d, e = _octets(c)
    return F.when(is_ipv4(c), ((a * 256 + b) * 256 + d) * 256 + e)
