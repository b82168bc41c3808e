"""Parsing of amounts stored as text with thousands commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# A plain decimal number, optionally signed and in exponent form, after commas are removed.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_amount(col: Column | str, strict: bool = True, dtype: str = MONEY) -> Column:
    """Remove every comma, ignore edge spaces and read the text as a decimal.

    ``1,204.50`` gives 1204.5. NULL gives NULL. With ``strict`` any other text
    that is not a number fails the job (independent of ANSI mode); otherwise it
    gives NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    value = F.trim(F.replace(text, F.lit(","), F.lit(""))).try_cast(dtype)
    if not strict:
        return value
    failure = F.raise_error(F.concat(F.lit("amount text is not a number: "), text))
    return F.when(text.isNotNull() & value.isNull(), failure).otherwise(value).cast(dtype)


def reads_as_number(col: Column | str) -> Column:
    """True when the text, with commas removed, is a number; NULL for NULL input."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.isNotNull(), F.replace(text, F.lit(","), F.lit("")).rlike(NUMBER_TEXT))
