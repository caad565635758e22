"""Arithmetic and numeric parsing that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    get,
    isnan,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    signum,
    substring_index,
    transform,
    try_divide,
    when,
    zeroifnull,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_INTEGRAL_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return when(~isnan(value), value)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of integers as a percentage to two decimals, rounding half away from zero.

    Rounding uses integer arithmetic because doubles can misround ties: 23 / 160 must give 14.38.
    """
    scaled = F.abs(numerator.cast("decimal(20,0)")) * 20_000 + denominator
    return signum(numerator) * call_function("div", scaled, denominator * 2) / 100


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def _parse_scaled_integer(text: Column) -> Column:
    """Normalize an integer-valued decimal string to plain digits by shifting its decimal point."""
    mantissa = substring_index(lower(text), "e", 1)
    point_index = length(substring_index(mantissa, ".", 1))
    signed_digits = regexp_replace(replace(mantissa, lit(".")), r"(?<!0)0++\z", "")
    digits = regexp_replace(signed_digits, r"\A[+-]?0*+", "")
    exponent = zeroifnull(regexp_extract(text, "[eE](.*)", 1).try_cast("double"))
    n_zeros = point_index + exponent - length(signed_digits)
    sign = when(text.startswith("-"), "-").otherwise("")
    normalized = when(
        n_zeros.between(0, 18),
        concat(sign, digits, repeat(lit("0"), n_zeros.try_cast("int"))),
    )
    return when(
        text.rlike(DECIMAL_PATTERN), when(digits == "", "0").otherwise(normalized)
    )


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer such as '30', '30.0' or '3e1'; return null if invalid or out of range.

    The digits are never cast to double, so 19-digit ids do not lose precision.
    """
    plain = substring_index(text, ".", 1).try_cast(sql_type)
    # Spark skips codegen for lambdas. Inlining the parser for these rare formats across many
    # columns would make the generated method too large for the JVM to compile.
    scaled = get(transform(array(text), _parse_scaled_integer), 0).try_cast(sql_type)
    return when(text.rlike(_PLAIN_INTEGRAL_PATTERN), plain).otherwise(scaled)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse ``text`` strictly as a 'double', 'int' or 'bigint', returning null if invalid."""
    return (
        parse_decimal(text) if sql_type == "double" else parse_integer(text, sql_type)
    )
