"""Scalar column expressions used throughout the models.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"

# Platform fee rule: 2% of the amount, rounded half up to cents, charged only
# when the amount is over 50 euro.
FEE_RATE = Decimal("0.02")
FEE_THRESHOLD = Decimal("50")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column) -> Column:
    """ISO-8601 UTC text to timestamp. Text that does not parse is an error
    (ANSI cast), never a silent null."""
    return _c(col).cast("timestamp")


def to_money(col: str | Column) -> Column:
    """Wire double to two-decimal money, rounded half up."""
    return _c(col).cast(MONEY)


def to_day(col: str | Column) -> Column:
    """Timestamp to its UTC calendar date."""
    return F.to_date(_c(col))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero (10:59 to 11:01
    is 0)."""
    return F.timestamp_diff("HOUR", _c(start), _c(end))


def status_flag(col: str | Column, value: str) -> Column:
    """Exact equality as a boolean; null stays null."""
    return _c(col) == F.lit(value)


def kyc_label(col: str | Column) -> Column:
    """'verified' for true, 'not verified' for false, null or unknown."""
    return F.when(_c(col), F.lit("verified")).otherwise(F.lit("not verified"))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(F.lit(100) * _c(part), _c(whole))


def rounded_percent(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """Percentage rounded half up to ``digits`` decimals."""
    return F.round(percent(part, whole), digits)


def platform_fee(amount: str | Column) -> Column:
    """Fee for a sale amount in decimal money: 2% to cents when the amount is
    over 50, else 0.00; a null amount gives null."""
    a = _c(amount)
    fee = F.round(a * F.lit(FEE_RATE), 2).cast(MONEY)
    return F.when(a.isNull(), F.lit(None).cast(MONEY)).when(
        a > F.lit(FEE_THRESHOLD), fee
    ).otherwise(F.lit(Decimal("0.00")).cast(MONEY))


def iso_text(col: str | Column) -> Column:
    """Timestamp as wire text ``yyyy-MM-ddTHH:mm:ssZ`` (UTC)."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def prefixed_id(prefix: str, number: str | Column, digits: int) -> Column:
    """Id text such as ``u0000042``: a prefix and a zero-padded number.
    ``format_string`` widens long numbers instead of truncating them."""
    return F.format_string(f"{prefix}%0{digits}d", _c(number))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour containing ts."""
    return F.date_trunc("hour", _c(ts))


def hourly_session_id(user_id: str | Column, ts: str | Column) -> Column:
    """Session id of a user's UTC clock hour: ``s`` + the user id without its
    first character + ``-`` + ``yyyyMMddHH``. A fixed hourly bucket, not an
    inactivity gap."""
    u = _c(user_id)
    return F.concat(
        F.lit("s"), F.substring(u, 2, 1 << 30), F.lit("-"), F.date_format(_c(ts), "yyyyMMddHH")
    )


def load_hour(load_id: str | Column) -> Column:
    """A load id ``yyyyMMddHH`` (bigint) as the UTC timestamp of its hour."""
    return F.to_timestamp(_c(load_id).cast("string"), "yyyyMMddHH")
