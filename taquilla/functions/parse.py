"""Typed reads of dirty text: numbers, whole numbers, dates, room types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taquilla.functions.text import _col, strip_outer

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. '1,5', '2D' and 'abc' are not numbers.
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Whole numbers written as integers or with a zero fraction ('120.0').
_WHOLE_TEXT_RE = r"^([+-]?\d+)(\.0*)?\z"

ROOM_TYPES = ("2D", "3D", "VIP", "XD")

# Date layouts understood by the loaders. ISO is always year-month-day; the
# others put the day first. Each may carry a ' HH:mm:ss' time.
ISO = "iso"
DAY_FIRST_SEPARATORS = "/-."


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_RE)


def to_double(c: Column | str) -> Column:
    """Double when the text is a decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))


def to_whole(c: Column | str) -> Column:
    """Bigint when the text is a whole number ('120.0' gives 120), else null."""
    c = _col(c)
    exact = F.regexp_extract(c, _WHOLE_TEXT_RE, 1).try_cast("bigint")
    d = c.try_cast("double")
    via_double = F.when(
        c.rlike(DECIMAL_RE) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)),
        d.cast("bigint"),
    )
    return F.coalesce(exact, via_double)


def _ts(y: Column, m: Column, d: Column, hh: Column, mi: Column, ss: Column) -> Column:
    return F.try_make_timestamp_ntz(
        y.try_cast("int"),
        m.try_cast("int"),
        d.try_cast("int"),
        F.coalesce(hh.try_cast("int"), F.lit(0)),
        F.coalesce(mi.try_cast("int"), F.lit(0)),
        F.coalesce(ss.try_cast("int"), F.lit(0)).cast("decimal(16,6)"),
    )


def to_date_ts(
    c: Column | str,
    iso: bool = True,
    day_first_separators: str = DAY_FIRST_SEPARATORS,
    with_time: bool = True,
) -> Column:
    """Timestamp (no time zone) from date text, or null.

    Accepts ``yyyy-MM-dd`` (when ``iso``) and ``d<sep>M<sep>yyyy`` for each
    separator in ``day_first_separators``, optionally followed by
    ``' HH:mm:ss'``. Impossible dates such as 31/02/2024 give null. The
    layout is recognised with one pattern per family and the numbers are
    taken from a single split, which keeps the generated code small.
    """
    c = _col(c)
    t = r"( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?" if with_time else ""
    parts = F.split(c, "[^0-9]+")
    p = [F.get(parts, i) for i in range(6)]
    choices = []
    if iso:
        rx = rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{t}\z"
        choices.append(F.when(c.rlike(rx), _ts(p[0], p[1], p[2], p[3], p[4], p[5])))
    if day_first_separators:
        seps = "".join("\\" + x for x in day_first_separators)
        rx = rf"^[0-9]{{1,2}}([{seps}])[0-9]{{1,2}}\1[0-9]{{4}}{t}\z"
        choices.append(F.when(c.rlike(rx), _ts(p[2], p[1], p[0], p[3], p[4], p[5])))
    return F.coalesce(*choices) if len(choices) > 1 else choices[0]


def date_key(ts: Column | str) -> Column:
    """yyyymmdd as a bigint."""
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("bigint")


def normalize_room_type(c: Column | str) -> Column:
    """2D, 3D, VIP or XD ignoring case and padding; anything else is null."""
    u = F.upper(strip_outer(c))
    return F.when(u.isin(*ROOM_TYPES), u)


def stem(c: Column | str) -> Column:
    """File name without its folder and without its last extension."""
    base = F.regexp_extract(_col(c), r"([^/]*)\z", 1)
    return F.regexp_replace(base, r"\.[^.]*\z", "")
