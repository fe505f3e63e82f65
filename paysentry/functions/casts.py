"""Safe casts from raw landing text: a value that does not parse becomes NULL.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c) -> Column:
    """Trimmed text with an optional sign and digits only, as BIGINT ('00012' is 12)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def to_int(c) -> Column:
    """Trimmed text with an optional sign and digits only, as INT."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def to_decimal(c, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text (no thousands separator, no exponent), rounded half-up."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def is_decimal_text(c) -> Column:
    return F.trim(_col(c)).rlike(_DECIMAL_TEXT)


def to_timestamp(c, fmt: str = TS_FORMAT) -> Column:
    """Text in ``fmt`` that names an existing instant; anything else is NULL."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))


def to_date(c, fmt: str = DATE_FORMAT) -> Column:
    """A valid calendar date in ``fmt`` ('2024-02-30' and '05/03/2024' are NULL)."""
    ts = F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))
    return ts.cast("date")


def md5_u32(c) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 8), 16, 10).cast("bigint")


def half_up(c, scale: int, precision: int = 18) -> Column:
    """Round a decimal half-up and fix its type."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def ratio(num, den) -> Column:
    """Double ratio; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))
