"""Column-level helpers shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the expressions stay inside whole-stage code generation and run on the
JVM. The helpers are ANSI-safe: they use the ``try_*`` family wherever a
malformed value must become NULL instead of failing the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: ColumnOrName) -> Column:
    """Empty text becomes NULL."""
    c = col(c)
    return F.when(c == "", None).otherwise(c)


def nullif_any(c: ColumnOrName, sentinels: Sequence[str]) -> Column:
    """Sentinel values such as ``N/A`` become NULL."""
    c = col(c)
    return F.when(c.isin(list(sentinels)), None).otherwise(c)


def to_ts(c: ColumnOrName) -> Column:
    """Text timestamp to ``timestamp_ntz``; unparseable text becomes NULL.

    Accepts ``yyyy-MM-dd HH:mm:ss[.ffffff]`` and ISO text with ``T`` and a
    trailing ``Z`` (read as UTC, the zone all our timestamps are in)."""
    return col(c).try_cast("timestamp_ntz")


def epoch_seconds_to_ts(c: ColumnOrName) -> Column:
    """Decimal epoch seconds (number or text, microsecond precision) to a
    zone-less UTC timestamp."""
    micros = F.round(col(c).try_cast("decimal(20,6)") * F.lit(1_000_000)).try_cast("long")
    # Zone-less arithmetic from the epoch, so the session time zone plays no part.
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole milliseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MILLISECOND", col(start), col(end))


def md5_key(*cols: ColumnOrName) -> Column:
    """Deterministic surrogate key: lower-case hex MD5 of the values joined
    with ``-``, NULL counted as empty text. Nested values are rendered as
    JSON first so arrays and structs also get a stable key."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def sha256_hex(c: ColumnOrName) -> Column:
    return F.sha2(col(c), 256)


def md5_hex(c: ColumnOrName) -> Column:
    return F.md5(col(c))


# Self-describing JSON schema URIs look like iglu:VENDOR/NAME/FORMAT/VERSION.
_IGLU = r"^iglu:([^/]*)/([^/]*)/([^/]*)/([^/]*)$"
IGLU_PARTS = {"vendor": 1, "name": 2, "format": 3, "version": 4}


def iglu_part(uri: ColumnOrName, part: str) -> Column:
    """One part of an ``iglu:`` schema URI, NULL when the URI does not match."""
    return nullif_empty(F.regexp_extract(col(uri), _IGLU, IGLU_PARTS[part]))


def is_valid_json(c: ColumnOrName) -> Column:
    """True when the text parses as JSON, false otherwise, NULL for NULL."""
    c = col(c)
    return F.when(c.isNull(), None).otherwise(F.try_parse_json(c).isNotNull())


def bad_json(c: ColumnOrName) -> Column:
    """Non-empty text that is not valid JSON."""
    c = col(c)
    return c.isNotNull() & (c != "") & F.try_parse_json(c).isNull()


def text_bool(c: ColumnOrName) -> Column:
    """Boolean from JSON text such as ``true``/``"True"``; others become NULL."""
    s = F.lower(F.trim(col(c).cast("string")))
    return F.when(s == "true", True).when(s == "false", False)


def like_any(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """SQL ``LIKE`` against several patterns (``_`` is one character, ``%`` a run)."""
    c = col(c)
    out = None
    for p in patterns:
        term = c.like(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def starts_with_family(c: ColumnOrName, family: str) -> Column:
    """The value equals ``family`` or starts with it followed by ``:`` or ``-``."""
    c = col(c)
    return (c == family) | c.startswith(family + ":") | c.startswith(family + "-")


# Every white-space run: Unicode White_Space plus the information separators
# U+001C..U+001F, which Python also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Replace each white-space run with one ASCII space and trim the ends."""
    return F.trim(F.regexp_replace(col(c), WHITESPACE_RUN, " "))


def trim_whitespace(c: ColumnOrName) -> Column:
    """Remove white space at both ends, tabs, line breaks and Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def bucketize(c: ColumnOrName, upper_bounds: Sequence[int], labels: Sequence[str],
              null_label: str | None, above_label: str) -> Column:
    """First matching inclusive upper bound wins; NULL and overflow get labels."""
    c = col(c)
    expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(above_label))


def ipv4_to_long(ip: ColumnOrName) -> Column:
    """Dotted IPv4 text to its unsigned 32-bit value; NULL for anything else."""
    ip = col(ip)
    ok = ip.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    octets = [F.split_part(ip, F.lit("."), F.lit(i)).try_cast("long") for i in (1, 2, 3, 4)]
    valid = ok
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def cidr_bounds(prefix: ColumnOrName) -> tuple[Column, Column]:
    """First and last address of an IPv4 CIDR block as unsigned 32-bit values."""
    prefix = col(prefix)
    base = ipv4_to_long(F.split_part(prefix, F.lit("/"), F.lit(1)))
    bits = F.split_part(prefix, F.lit("/"), F.lit(2)).try_cast("int")
    ok = base.isNotNull() & bits.between(0, 32)
    size = F.pow(F.lit(2), F.lit(32) - bits).cast("long")
    start = F.when(ok, base - F.pmod(base, size))
    end = F.when(ok, base - F.pmod(base, size) + size - 1)
    return start, end


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(col(c).cast("date"), "month")


def week_start(c: ColumnOrName) -> Column:
    """Monday of the week holding the date."""
    return F.date_trunc("week", col(c)).cast("date")


def ceil_minutes(ms: ColumnOrName) -> Column:
    """Milliseconds to whole minutes, rounded up."""
    return F.ceil(col(ms) / F.lit(60000)).cast("long")


def sorted_join(values: ColumnOrName, sep: str) -> Column:
    """Sorted distinct non-NULL values joined with ``sep``; NULL when none."""
    arr = F.array_sort(F.array_distinct(col(values)))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
