"""Safe parsers that return null for malformed or out-of-range input instead of failing the job.

Spark's casts are more lenient than the source file format (they accept `2013` as a date and `NaN` as a
number), so each parser validates the text against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgervane.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    WHOLE_NUMBER,
)

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?[0-9]++)?\z"
_BOUNDED_EXPONENT_PATTERN = rf"^{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^(?:{_MANTISSA}[eE]-0*+[0-9]{{5,}}|(?=[^1-9]*[eE]){_MANTISSA}[eE][+-]?[0-9]++)\z"
)
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DAY = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_ISO_DATE_PATTERN = rf"^{_ISO_DAY}\z"
_US_DATE_PATTERN = rf"^([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})\z"
_TIMESTAMP_PATTERN = "^" + _ISO_DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,7})?\z"


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding to the type's scale with HALF_UP (ties away from zero)."""
    type_name = decimal_type.simpleString()
    # The cast expands every digit, so skip it for extreme exponents, which give zero or overflow anyway.
    parsed = F.when(text.rlike(_BOUNDED_EXPONENT_PATTERN), text).try_cast(type_name)
    return F.coalesce(
        parsed, F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(type_name))
    )


def parse_double(text: Column) -> Column:
    """Parse a finite floating-point number."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_flag(text: Column) -> Column:
    """Parse a numeric flag: true if it rounds to 1, false for any other number of up to 38 digits."""
    return parse_decimal(text, WHOLE_NUMBER) == 1


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` or `M/d/yyyy` format."""
    year_first = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_US_DATE_PATTERN), year_first)
        .try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp with up to seven fractional digits, truncated to six."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    BOOLEAN: parse_flag,
    DATE: parse_date,
    DOUBLE: parse_double,
    TIMESTAMP: parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` with the parser for `data_type`."""
    if data_type == TEXT:
        return text
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if data_type in (BIGINT, INT):
        return parse_decimal(text, WHOLE_NUMBER).try_cast(data_type.simpleString())
    if data_type not in _PARSERS:
        raise ValueError(f"Text cannot be parsed as {data_type.simpleString()}.")
    return _PARSERS[data_type](text)
