"""Scalar rules of the warehouse, as native Spark SQL expressions.

Each rule is written once as SQL expression text over a column name and
returned as a ``Column`` (one ``expr`` call, so building a wide projection
stays cheap).  Everything stays inside whole-stage code generation: regular
expressions, ``try_cast`` and arithmetic only.  Dirty input never raises; it
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- SQL text


def is_data_row_sql(year: str = "Year") -> str:
    return f"({q(year)} IS NOT NULL AND {q(year)} <> 'Year')"


def real_date_sql(text: str) -> str:
    t = q(text)
    return (
        f"CASE WHEN length({t}) = 10 AND {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
        f"THEN try_to_date({t}, 'yyyy-MM-dd') END"
    )


def as_int_sql(text: str) -> str:
    return f"try_cast({q(text)} AS INT)"


def clock_minutes_sql(text: str) -> str:
    t = q(text)
    return (
        f"CASE WHEN length({t}) = 4 AND {t} RLIKE '^([01][0-9]|2[0-3])[0-5][0-9]$' "
        f"THEN int(substring({t}, 1, 2)) * 60 + int(substring({t}, 3, 2)) END"
    )


def read_decimal_sql(text: str, precision: int = 9, scale: int = 2) -> str:
    return f"try_cast(trim({q(text)}) AS DECIMAL({precision},{scale}))"


def as_minutes_sql(text: str) -> str:
    return f"try_cast({read_decimal_sql(text)} AS SMALLINT)"


def as_count_sql(text: str) -> str:
    m = as_minutes_sql(text)
    return f"CASE WHEN {m} BETWEEN 0 AND 255 THEN {m} END"


def as_flag_sql(text: str) -> str:
    return f"({read_decimal_sql(text, 3, 2)} <> 0)"


def warehouse_tail_sql(text: str) -> str:
    t = q(text)
    return f"CASE WHEN rtrim({t}) <> '' AND upper(rtrim({t})) <> 'UNKNOW' THEN {t} END"


def hash_key_sql(text_sql: str) -> str:
    return f"CAST(conv(substring(sha2({text_sql}, 256), 49, 16), 16, -10) AS BIGINT)"


def flight_key_text_sql(
    date: str,
    carrier: str = "DOT_ID_Reporting_Airline",
    flight_number: str = "Flight_Number_Reporting_Airline",
    origin: str = "OriginAirportID",
    sched_dep: str = "CRSDepTime",
) -> str:
    parts = ", ".join(as_int_sql(c) for c in (carrier, flight_number, origin, sched_dep))
    return f"concat_ws('|', date_format({q(date)}, 'yyyyMMdd'), {parts})"


# ---------------------------------------------------------------- Columns


def is_data_row(year: str = "Year") -> Column:
    """A staged row is data unless its first field is NULL or repeats the header."""
    return F.expr(is_data_row_sql(year))


def real_date(text: str) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``; anything else is NULL.

    The shape guard keeps Spark from reading ``2002`` or ``2004-7-14`` as dates,
    and ``try_to_date`` turns impossible days such as ``2004-02-30`` into NULL.
    """
    return F.expr(real_date_sql(text))


def yyyymm(date: str) -> Column:
    """Integer month key ``yyyyMM`` of a date column."""
    return F.expr(f"year({q(date)}) * 100 + month({q(date)})")


def month_of_file(source_file: str = "SourceFile") -> Column:
    """``yyyyMM`` from a monthly file name starting ``otp_YYYY_MM``; NULL otherwise."""
    s = q(source_file)
    return F.expr(
        f"CASE WHEN {s} RLIKE '^otp_[0-9]{{4}}_[0-9]{{2}}' "
        f"THEN int(substring({s}, 5, 4)) * 100 + int(substring({s}, 10, 2)) END"
    )


def as_int(text: str) -> Column:
    """Text read as a 32-bit integer (``0900`` gives 900); otherwise NULL."""
    return F.expr(as_int_sql(text))


def clock_minutes(text: str) -> Column:
    """``hhmm`` clock text to minutes after midnight.

    Exactly four ASCII digits, hours 00-23 and minutes 00-59; everything else,
    ``2400`` included, is NULL.
    """
    return F.expr(clock_minutes_sql(text))


def clock_text(minutes: str) -> Column:
    """Minutes after midnight rendered ``HH:mm:ss``."""
    m = q(minutes)
    return F.expr(f"CASE WHEN {m} IS NOT NULL THEN format_string('%02d:%02d:00', {m} div 60, {m} % 60) END")


def read_decimal(text: str, precision: int = 9, scale: int = 2) -> Column:
    """Text with surrounding blanks removed, read as ``decimal(precision, scale)``.

    Extra fraction digits round half up; unreadable or too wide values are NULL.
    """
    return F.expr(read_decimal_sql(text, precision, scale))


def as_minutes(text: str) -> Column:
    """A measure written as a decimal (``-5.00``), truncated toward zero to smallint."""
    return F.expr(as_minutes_sql(text))


def as_count(text: str) -> Column:
    """Like :func:`as_minutes`, but only 0..255 (a one-byte count) survives."""
    return F.expr(as_count_sql(text))


def as_flag(text: str) -> Column:
    """A flag written ``1.00``/``0.00``: zero is false, other readable values true.

    The value must fit ``decimal(3,2)``, so ``10.00`` and ``true`` are NULL.
    """
    return F.expr(as_flag_sql(text))


def warehouse_tail(text: str) -> Column:
    """Raw tail to warehouse tail: blanks and the ``UNKNOW`` marker become NULL.

    The match ignores case and trailing blanks; every other value is kept exactly.
    """
    return F.expr(warehouse_tail_sql(text))


def hash_key(text: str) -> Column:
    """Last 8 bytes of SHA-256 of the UTF-8 text, as a big-endian signed 64-bit integer."""
    return F.expr(hash_key_sql(q(text)))


def flight_key_text(date: str, **parts: str) -> Column:
    """Natural flight key as text: ``yyyyMMdd|carrier|number|origin|hhmm-as-integer``.

    Parts that are NULL or not integers are left out together with their separator.
    """
    return F.expr(flight_key_text_sql(date, **parts))


def flight_key(date: str, **parts: str) -> Column:
    """Deterministic 64-bit flight key; depends only on the five natural-key values."""
    return F.expr(hash_key_sql(flight_key_text_sql(date, **parts)))
