"""Column expressions that clean raw text into typed values.

All of these stay inside whole-stage codegen: they are built-in expressions,
never Python functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.schemas import STARTER_MARK

# A pattern ends with \z, since $ would also match before a final newline.
# Optional minus sign and ASCII digits only: full-width digits, '1_0', ' 1',
# '1.5' and 'N/A' are not integers here.
_SIGNED_DIGITS = r"^-?[0-9]+\z"
# A plain decimal number, optionally with a fraction, as season pages print them.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Playing time 'M:SS' (minutes may exceed 59); a third part is ignored.
_CLOCK = r"^([0-9]+):([0-9]+)(:.*)?\z"


def starter_flag(raw: Column) -> Column:
    """1 for exactly the starter mark (U+3007), otherwise 0."""
    return F.when(raw == F.lit(STARTER_MARK), 1).otherwise(0)


def blank_as_zero(raw: Column, dtype: str = "int") -> Column:
    """Box-score count: '' is 0, signed ASCII digits parse, anything else is null."""
    parsed = F.when(raw.rlike(_SIGNED_DIGITS), raw.try_cast(dtype))
    return F.when(raw == F.lit(""), F.lit(0).cast(dtype)).otherwise(parsed)


def whole_number(raw: Column, dtype: str = "int") -> Column:
    """Season-page count: a decimal with a whole value ('12', '12.0'); '' and the rest are null."""
    integral = F.regexp_extract(raw, r"^([+-]?[0-9]+)", 1)
    fraction = F.regexp_extract(raw, r"\.([0-9]+)\z", 1)
    is_whole = raw.rlike(_DECIMAL) & fraction.rlike("^0*$")
    return F.when(is_whole, integral.try_cast(dtype))


def clock_to_seconds(raw: Column) -> Column:
    """'M:SS' to 60*M + SS; null when there is no colon or a part is not a number."""
    mins = F.regexp_extract(raw, _CLOCK, 1).try_cast("int")
    secs = F.regexp_extract(raw, _CLOCK, 2).try_cast("int")
    return F.when(raw.rlike(_CLOCK), F.try_add(F.try_multiply(mins, F.lit(60)), secs))


def strip_newlines_spaces(raw: Column) -> Column:
    """Strip only '\\n' and ' ' from both ends; tabs and inner spaces stay."""
    return F.btrim(raw, F.lit("\n "))


def text_length(raw: Column) -> Column:
    """Length in Unicode characters."""
    return F.char_length(raw)
