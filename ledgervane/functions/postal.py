"""Normalization of postal codes and other inconsistently formatted identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LENGTH = 5


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits from `text`."""
    return F.regexp_replace(text, "[^0-9]+", "")


def pad_zip(code: Column) -> Column:
    """Left-pad `code` with zeros, or truncate it on the right, to five characters."""
    return F.lpad(code, ZIP_LENGTH, "0")


def zip5(postal_code: Column | str) -> Column:
    """Return the first five digits of a postal code, zero-padded, or `00000` if it has no digits."""
    return pad_zip(digits_only(postal_code))


def zip5_or_null(postal_code: Column | str) -> Column:
    """Like `zip5`, but return null if the code has no digits."""
    return pad_zip(F.nullif(digits_only(postal_code), F.lit("")))
