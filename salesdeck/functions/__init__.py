"""Column expressions shared by the jobs: text cleanup, parsers and rounding."""

from salesdeck.functions.numeric import money, ratio, total
from salesdeck.functions.parse import price_number, parse_timestamp
from salesdeck.functions.text import WHITE_SPACE, is_blank, strip_white_space

__all__ = [
    "WHITE_SPACE",
    "is_blank",
    "money",
    "parse_timestamp",
    "price_number",
    "ratio",
    "strip_white_space",
    "total",
]
