"""Scalar column expressions for parsing and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java patterns; \z anchors at the very end, so a trailing newline does not match.
# A decimal number as it appears in a position: optional sign, digits and an
# optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A price once the currency symbol and thousands separators are gone.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A posting time: local date and time followed by Z, +HH:MM or +HHMM.
POSTED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_keys(labels: Column | str) -> Column:
    """Keys of a label map, lower-cased, in the order they were written.

    Keys that become equal are all kept; an empty map gives an empty array and
    a null map gives null.
    """
    return F.transform(F.map_keys(_col(labels)), lambda k: F.lower(k))


def split_position(position: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude from ``lat;lon`` text.

    Both are null unless the first two ``;``-separated parts are decimal
    numbers; further parts are ignored.
    """
    parts = F.split(_col(position), ";")
    lat_text, lon_text = F.get(parts, 0), F.get(parts, 1)
    ok = lat_text.rlike(DECIMAL_PATTERN) & lon_text.rlike(DECIMAL_PATTERN)
    ok = F.coalesce(ok, F.lit(False))
    return (F.when(ok, lat_text.cast("double")), F.when(ok, lon_text.cast("double")))


def _price_digits(price: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(price, r"^\$", ""), ",", "")


def price_is_valid(price: Column | str) -> Column:
    """True for a null price or for ``[$]digits[.digits]`` once commas are dropped."""
    p = _col(price)
    return p.isNull() | _price_digits(p).rlike(PRICE_PATTERN)


def parse_price(price: Column | str) -> Column:
    """Price text as a number: one leading ``$`` and every comma dropped.

    ``$1,450`` and ``1450`` give 1450.0; ``call``, ``$NaN``, ``$`` and
    ``$1450/mo`` give null, as does a null price.
    """
    p = _col(price)
    digits = _price_digits(p)
    return F.when(digits.rlike(PRICE_PATTERN), digits.cast("double"))


def parse_posted(posted: Column | str) -> Column:
    """The instant a posting time with an offset denotes, else null.

    The text must be ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:MM`` or
    ``+HHMM``; text without an offset is not an instant and gives null.
    """
    p = _col(posted)
    with_colon = F.regexp_replace(p, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.when(p.rlike(POSTED_PATTERN), F.try_to_timestamp(with_colon,
                                                               F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """Round half up at ``places`` decimals: ``floor(x * 10^p + 0.5) / 10^p``.

    Written out so the result does not depend on how an engine rounds the
    decimal expansion of a double.
    """
    scale = float(10 ** places)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def weekday(ts: Column | str, zone: str, session_zone: str) -> Column:
    """Day of the week of an instant in ``zone``: 1 is Sunday, 7 is Saturday."""
    local = F.convert_timezone(F.lit(session_zone), F.lit(zone),
                               _col(ts).cast("timestamp_ntz"))
    return F.dayofweek(local)
