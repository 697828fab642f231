"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replyscope.config import FAILED_REPLY_COUNT, POST_URL_BASE, REPLY_COUNT_ELEMENT_PREFIX

MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_num(c) -> Column:
    """A decimal-string id as a number, so that ids of different widths order correctly."""
    return _col(c).try_cast("decimal(20,0)")


def status_num() -> Column:
    """The post id as a number; usable as a deferred ordering key."""
    return id_num("status_id")


def guarded_ratio(num, den, zero_over_zero=None) -> Column:
    """``num / den`` as a double without ever producing NaN or raising.

    A positive numerator over zero gives Infinity; ``0 / 0`` gives
    ``zero_over_zero`` (null by default, 0.0 for the stored ratio).
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    zero = F.lit(None).cast("double") if zero_over_zero is None else F.lit(float(zero_over_zero))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(float("inf"))).when(n < 0, F.lit(float("-inf"))).otherwise(zero))
        .otherwise(n / d)
    )


def is_blank(c) -> Column:
    """True when a string is null or empty."""
    return _col(c).isNull() | (_col(c) == "")


_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _split(v: float) -> tuple[float, float]:
    t = _SPLITTER * v
    hi = t - (t - v)
    return hi, v - hi


def _double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)"


def decimal_text_sql(name: str, digits: int) -> str:
    """SQL text of ``decimal_text`` for the column ``name``."""
    x = f"`{name}`"
    pattern = "0." + "0" * digits if digits > 0 else "0"
    scale = float(10 ** (digits + 1))
    c_hi, c_lo = _split(scale)
    ax = f"abs({x})"
    scaled = f"(CAST({ax} AS DECIMAL(38,18)) * CAST({10 ** (digits + 1)} AS DECIMAL(20,0)))"
    tie = f"floor({scaled})"
    is_tie = f"({ax} > 0 AND {ax} < {_double(1e11)} AND {scaled} = {tie} AND pmod({tie}, 10) = 5)"
    product = f"({ax} * {_double(scale)})"
    t = f"({ax} * {_double(_SPLITTER)})"
    x_hi = f"({t} - ({t} - {ax}))"
    x_lo = f"({ax} - {x_hi})"
    error = (f"((({x_hi} * {_double(c_hi)} - {product}) + {x_hi} * {_double(c_lo)} + {x_lo} * {_double(c_hi)})"
             f" + {x_lo} * {_double(c_lo)})")
    side = f"(({product} - CAST({tie} AS DOUBLE)) + {error})"
    kept = f"CAST(floor({tie} / 10) AS DECIMAL(38,0))"
    unit = f"CAST({10 ** digits} AS DECIMAL(20,0))"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    up = f"concat({sign}, format_number(CAST(({kept} + 1) / {unit} AS DECIMAL(38,18)), '{pattern}'))"
    down = f"concat({sign}, format_number(CAST({kept} / {unit} AS DECIMAL(38,18)), '{pattern}'))"
    return (
        f"CASE WHEN {x} IS NULL THEN 'NA' "
        f"WHEN {x} = CAST('Infinity' AS DOUBLE) THEN 'Inf' "
        f"WHEN {x} = CAST('-Infinity' AS DOUBLE) THEN '-Inf' "
        f"WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {is_tie} AND {side} > 0 THEN {up} "
        f"WHEN {is_tie} AND {side} < 0 THEN {down} "
        f"ELSE format_number({x}, '{pattern}') END"
    )


def decimal_text(name: str, digits: int) -> Column:
    """A double column as fixed-point text, rounded like C's printf: on the
    exact binary value, with exact halves to even.

    So 0.0625 gives 0.062, 0.0005 gives 0.001 and 2.675 gives 2.67 at the
    matching precision.  Java's ``DecimalFormat`` rounds the shortest decimal
    form of the double instead; the two differ only when that form is a tie
    at the next digit.  Only then is the exact binary value compared with the
    tie: ``x * 10^(digits+1)`` is formed exactly as a double plus its rounding
    error (Dekker's product), so the sign of ``x * 10^(digits+1) - tie`` is
    exact.  Infinity prints as ``Inf``.  Built as one SQL expression, so the
    whole expression costs a single call to the JVM.
    """
    return F.expr(decimal_text_sql(name, digits))


def utc_wall_clock(c, zone: str = "UTC") -> Column:
    """The wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ.

    Independent of the session time zone, so date parts and text come out
    the same on every cluster.
    """
    ntz = _col(c).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ntz)


def utc_text(c, fmt: str, zone: str = "UTC") -> Column:
    """Format an instant in ``zone`` with a datetime pattern."""
    return F.date_format(utc_wall_clock(c, zone), fmt)


def time_parts(c, suffix: str) -> list[Column]:
    """Year, month, day, hour, minute and whole second of an instant, in UTC."""
    w = utc_wall_clock(c)
    return [
        F.year(w).alias(f"year_{suffix}"),
        F.month(w).alias(f"month_{suffix}"),
        F.dayofmonth(w).alias(f"day_{suffix}"),
        F.hour(w).alias(f"hour_{suffix}"),
        F.minute(w).alias(f"minute_{suffix}"),
        F.floor(F.second(w)).cast("int").alias(f"second_{suffix}"),
    ]


def scrape_stamp(c, resolution_min: int = 1) -> Column:
    """Quantise a time to the run-stamp grid.

    Round to the nearest minute (30 seconds rounds up); with ``m`` that
    minute of the hour, the stamp is the hour start plus
    ``res * round_half_even((m - res - 1) / res)`` minutes.  The offset may be
    negative and then reaches into the previous hour.  Works on epoch
    microseconds, so it is the same in every session time zone.
    """
    res = int(resolution_min)
    micros = F.unix_micros(_col(c))
    rounded_min = F.floor((micros + MICROS_PER_MINUTE // 2) / F.lit(MICROS_PER_MINUTE)).cast("long")
    minute_of_hour = F.pmod(rounded_min, F.lit(60))
    hour_start_min = rounded_min - minute_of_hour
    offset = F.bround((minute_of_hour - res - 1).cast("double") / res, 0).cast("long") * res
    return F.timestamp_micros((hour_start_min + offset) * MICROS_PER_MINUTE)


def post_url(user, status_id) -> Column:
    """Permalink of a post."""
    return F.concat(F.lit(POST_URL_BASE), _col(user), F.lit("/status/"), _col(status_id))


def selector(status_id) -> Column:
    """CSS selector of the element holding a post's reply count."""
    return F.concat(F.lit("#" + REPLY_COUNT_ELEMENT_PREFIX), _col(status_id))


def search_string(user) -> Column:
    """Search query that finds posts mentioning, replying to or naming an account."""
    u = _col(user)
    return F.concat(F.lit("@"), u, F.lit(" OR to:"), u, F.lit(" OR "), u)


def reply_count_from_html(html, status_id) -> Column:
    """The reply count shown on a stored post page, or the failure sentinel.

    Finds the element whose id is exactly the reply-count id of
    ``status_id`` (other posts' elements are ignored), takes the text up to
    the next tag, keeps its digits and reads them as a whole number.  A null
    or empty page, a missing element or text without digits gives -42.
    The element is found with ``instr`` on a per-row marker, so the only
    regular expressions are constant and compiled once.
    """
    h = _col(html)
    sid = _col(status_id)
    dq = F.concat(F.lit('id="' + REPLY_COUNT_ELEMENT_PREFIX), sid, F.lit('"'))
    sq = F.concat(F.lit("id='" + REPLY_COUNT_ELEMENT_PREFIX), sid, F.lit("'"))
    pos_dq = F.instr(h, dq)
    pos_sq = F.instr(h, sq)
    start = F.when(pos_dq > 0, pos_dq + F.length(dq)).when(pos_sq > 0, pos_sq + F.length(sq))
    tail = F.call_function("substr", h, start)
    element_text = F.regexp_extract(tail, r"^[^>]*>([^<]*)", 1)
    digits = F.regexp_replace(element_text, r"[^0-9]", "")
    value = F.when(F.length(digits) > 0, digits.try_cast("long"))
    return F.when(h.isNull() | (h == "") | start.isNull(), F.lit(FAILED_REPLY_COUNT).cast("long")).otherwise(
        F.coalesce(value, F.lit(FAILED_REPLY_COUNT).cast("long"))
    )
