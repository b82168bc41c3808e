"""Text cleaning for labels and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_label(col: Column | str) -> Column:
    """Trim edge spaces, lower-case, then upper-case the first character of each word.

    Words are split at single spaces only, so tabs stay inside words and double
    spaces survive as an empty word. ``trim`` removes only the space character.
    Case mapping is Unicode's, independent of locale: ``EMEA`` becomes ``Emea``,
    ``o'NEIL`` becomes ``O'neil``. Spark's ``initcap`` is not used because it
    title-cases the original first character instead of the lower-cased one,
    which differs for letters such as the dotted capital I. A first letter whose
    upper case would be several letters stays as it is. NULL stays NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    words = F.split(F.lower(F.trim(text)), " ", -1)
    capitalised = F.transform(words, lambda w: F.concat(_upper_one(F.substring(w, 1, 1)), w.substr(F.lit(2), F.length(w))))
    return F.when(text.isNotNull(), F.concat_ws(" ", capitalised))


def _upper_one(ch: Column) -> Column:
    """Upper case of one character, kept as is when it would expand (``ß`` would become ``SS``).

    Keeping one character per character makes cleaning idempotent.
    """
    up = F.upper(ch)
    return F.when(F.length(up) == 1, up).otherwise(ch)


def clean_header_name(name: str) -> str:
    """Lower-case a column name and turn each space into one underscore."""
    return name.lower().replace(" ", "_")


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_header_name`; fail if two names collide."""
    cleaned = [clean_header_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both clean to {new!r}")
        seen[new] = original
    return df.toDF(*cleaned)
