"""Row-wise feature functions as native column expressions.

These score a whole table or stream inside whole-stage code generation; none
of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def keyword_split(text) -> Column:
    """Split at every single space, keeping empty words ('a  b' -> ['a', '', 'b'])."""
    return F.split(_c(text), " ", -1)


def card_issuer(cc_num) -> Column:
    """Issuer from the first decimal digit of a card number: 4 Visa, 5 MasterCard, 6 Discover, else other."""
    first = F.substring(_c(cc_num).cast("string"), 1, 1)
    return (
        F.when(first == "4", "Visa")
        .when(first == "5", "MasterCard")
        .when(first == "6", "Discover")
        .otherwise("other")
    )


def parse_boolean(text) -> Column:
    """True for exactly 'True', false for exactly 'False', null otherwise."""
    t = _c(text)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def iso_date(text) -> Column:
    """A 'yyyy-MM-dd' date, or null when the text is in any other form."""
    t = _c(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    us = F.unix_micros(_c(ts))
    day = ((us - F.pmod(us, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day)


def is_weekend(ts) -> Column:
    """1 when the UTC day is Saturday or Sunday, else 0 (day 0 of the epoch was a Thursday)."""
    us = F.unix_micros(_c(ts))
    day = ((us - F.pmod(us, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("long")
    return F.pmod(day + F.lit(3), F.lit(7)).isin(5, 6).cast("int")


def is_adult(event_ts, dob_date) -> Column:
    """1 when more than 18 x 365 days (leap days ignored) lie between birth and the event's UTC date."""
    days = F.datediff(utc_date(event_ts), _c(dob_date))
    return F.when(days > 18 * 365, 1).otherwise(0)


def absolute_int(x) -> Column:
    return F.abs(_c(x)).cast("int")


def local_datetime(text) -> Column:
    """ISO date-time text with an offset, read as local clock time (offset discarded)."""
    t = F.regexp_replace(_c(text), r"(Z|[+-]\d{2}:?\d{2})$", "")
    return F.try_to_timestamp(F.regexp_replace(t, "T", " "))


def age_in_days(local_ts, dob_date) -> Column:
    """Whole days from birth-date midnight to a local date-time, rounded down."""
    return F.datediff(F.to_date(_c(local_ts)), _c(dob_date)).cast("long")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres; null when any coordinate is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp rounding overshoot above 1 (a plain least() would also turn null into 1).
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def cosine_similarity(a, b, missing: float = -1.0) -> Column:
    """Cosine of two vectors: ``missing`` when either is null, null for a zero vector or unequal lengths."""
    a, b = _c(a), _c(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(missing))
        .when(F.size(a) != F.size(b), F.lit(None).cast("double"))
        .when((na == 0) | (nb == 0), F.lit(None).cast("double"))
        .otherwise(dot / (na * nb))
    )


def map_put(m, key: str, value: str) -> Column:
    """Set ``key`` to ``value`` in a string map, replacing any existing entry."""
    return F.map_concat(F.map_filter(_c(m), lambda k, v: k != F.lit(key)), F.create_map(F.lit(key), F.lit(value)))


def nested_array_append(a, values: list[str]) -> Column:
    """Append one inner array at the end of an array of arrays."""
    return F.array_append(_c(a), F.array(*[F.lit(v) for v in values]))


def struct_clear_field(s, field: str, dtype: str = "string") -> Column:
    """Set one struct field to null, keeping the others."""
    return _c(s).withField(field, F.lit(None).cast(dtype))


def decimal_text(x) -> Column:
    """A double as its shortest plain decimal text with at least one fractional digit.

    100 gives '100.0' and 12.5 gives '12.5'; values that Spark would print in
    scientific notation are written out in full instead.
    """
    x = _c(x)
    text = x.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
    exponent = part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), text).when(exponent >= 0, large).otherwise(small)
