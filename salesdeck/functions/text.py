"""Text predicates that treat every Unicode white-space character alike.

Spark's ``trim`` removes only the ASCII space, so a tab or a no-break space would
survive it; the exports contain both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points of Unicode's White_Space property, as one regex character class.
# Written with \x{...} escapes so the same text works in Java regex and in RE2.
WHITE_SPACE = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# The same code points as one string, for the character-set form of ``btrim``.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    ``btrim`` with a character set is a plain scan from each end, much cheaper
    than an anchored regular expression on long texts.
    """
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or only white space; never null.

    Stripping the start alone tells, and stops at the first other character.
    """
    return F.coalesce(F.ltrim(c, F.lit(WHITE_SPACE_CHARS)), F.lit("")) == F.lit("")
