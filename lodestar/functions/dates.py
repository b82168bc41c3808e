"""Day-first date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts, tried in this order: Spark pattern and the regular
# expression the whole text must match (day and month take one or two digits).
DAY_FIRST_FORMATS: tuple[tuple[str, str], ...] = (
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
)

# The slash form alone, as a parser that knows only one format would read the data.
SLASH_ONLY: tuple[tuple[str, str], ...] = DAY_FIRST_FORMATS[:1]


def parse_day_first(col: Column | str, formats: tuple[tuple[str, str], ...] = DAY_FIRST_FORMATS) -> Column:
    """Parse a date text with the first format that reads the whole text as a real date.

    Impossible dates (``31/2/2012``), blanks, other text and NULL give NULL; the
    result of a row never depends on other rows.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(text.rlike(rx), F.try_to_date(text, fmt)) for fmt, rx in formats])


def parses_as_date(col: Column | str) -> Column:
    """True when the text parses with one of the day-first formats, NULL for NULL input."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.isNotNull(), parse_day_first(text).isNotNull())
