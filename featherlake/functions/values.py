"""Feature values: their online text form, parsing of raw text, and declared types.

Every function returns a Column built from Spark's own expressions, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional fraction (no exponent, no commas).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# What a stored number may look like; Spark's own cast would also take '12d'.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Declared feature types and the Spark type their values take ('boolean' features hold 0/1).
DECLARED_TYPES = {"int": T.IntegerType(), "float": T.DoubleType(),
                  "string": T.StringType(), "boolean": T.IntegerType()}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column, dtype: T.DataType) -> Column:
    """The online text of a typed value: integers plain ('30'), floats and doubles as the
    shortest decimal that reads back to the same value of their own type ('75.3'),
    strings unchanged. NULL stays NULL."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("string")
    text = c.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(text.contains("E"), _without_exponent(text)).otherwise(text)
    return text


def _without_exponent(text: Column) -> Column:
    """'5.0E-4' as '0.0005' and '1.25E7' as '12500000.0'; every digit is kept."""
    sign, whole, fraction, power = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", i)
                                    for i in range(1, 5))
    fraction, power = F.regexp_replace(fraction, r"^0\z", ""), power.cast("int")
    digits, places = F.concat(whole, fraction), F.length(fraction)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.when(places <= power, F.concat(digits, F.repeat(F.lit("0"), power - places), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, places)))
    return F.concat(sign, F.when(power < 0, small).otherwise(large))


def decimal_text_to_float(c: str | Column) -> Column:
    """Text that is a plain decimal number once trimmed of spaces becomes a 32-bit float;
    blank, 'N/A', 'nan', '1,024.10' and every other text become NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def text_to_int_truncated(c: str | Column) -> Column:
    """Text that is an integer or decimal once trimmed, truncated toward zero ('41.7' is 41,
    '-0.5' is 0); other text, and values beyond the 32-bit range, become NULL."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("int"))


def indicator(c: str | Column, literal: str) -> Column:
    """1 where the column equals ``literal`` exactly (case and spaces matter), else 0;
    NULL gives 0."""
    return F.when(_col(c) == F.lit(literal), F.lit(1)).otherwise(F.lit(0)).cast("int")


def scaled_float(c: str | Column, divisor: float) -> Column:
    """``c / divisor`` with fractional division, stored as a 32-bit float."""
    return (_col(c).cast("double") / F.lit(float(divisor))).cast("float")


def parse_declared(text: str | Column, data_type: str | Column, target: str) -> Column:
    """The value of ``text`` in column ``target`` ('int', 'double' or 'string') when the
    feature's declared ``data_type`` maps to it; NULL otherwise or when it does not parse."""
    text, data_type = _col(text), (F.lit(data_type) if isinstance(data_type, str) else data_type)
    if target == "int":
        return F.when(data_type.isin("int", "boolean"), text.try_cast("int"))
    if target == "double":
        return F.when((data_type == "float") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
    if target == "string":
        return F.when(data_type == "string", text)
    raise ValueError(f"unknown target {target!r}")
