"""Column functions: label cleaning, day-first date parsing and amount parsing.

Every function returns a built-in Spark ``Column`` expression, so the work stays
inside whole-stage code generation on the executors.
"""

from lodestar.functions.dates import DAY_FIRST_FORMATS, SLASH_ONLY, parse_day_first, parses_as_date
from lodestar.functions.numbers import parse_amount, reads_as_number
from lodestar.functions.text import clean_header_name, clean_headers, clean_label

__all__ = [
    "DAY_FIRST_FORMATS",
    "SLASH_ONLY",
    "clean_header_name",
    "clean_headers",
    "clean_label",
    "parse_amount",
    "parse_day_first",
    "parses_as_date",
    "reads_as_number",
]
