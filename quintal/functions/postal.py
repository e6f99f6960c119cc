"""Postal codes: stored numbers padded to eight digits, typed text normalised.

A postal code stored as a number loses its leading zeros.  ``padded_postal`` puts
them back without ever cutting a longer code (Spark's ``lpad`` would truncate a
nine-digit value to eight and hide it from the gates).  ``typed_postal_digits``
keeps only the ASCII digits of what a user typed, with no padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL_LENGTH = 8


def padded_postal(code: Column, length: int = POSTAL_LENGTH) -> Column:
    text = code.cast("long").cast("string")
    return F.when(F.length(text) < length, F.lpad(text, length, "0")).otherwise(text)


def prefix(text: Column, size: int) -> Column:
    return F.substring(text, 1, size)


def typed_postal_digits(typed: Column) -> Column:
    return F.regexp_replace(typed, "[^0-9]", "")


def postal_is_valid(digits: Column, length: int = POSTAL_LENGTH) -> Column:
    return F.coalesce(F.length(digits) == length, F.lit(False))


def postal_formatted(digits: Column) -> Column:
    return F.when(
        postal_is_valid(digits),
        F.concat(F.substring(digits, 1, 5), F.lit("-"), F.substring(digits, 6, 3)),
    )
