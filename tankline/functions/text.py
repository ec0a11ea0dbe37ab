"""Text cells: missing-value tokens and label normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tankline.spec import MISSING_TOKENS

# Unicode white space as Python's str.strip() sees it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, ogham space, the typographic
# spaces U+2000-U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Written for Java and RE2 alike.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The same characters as a plain string, for character-set trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def null_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell, or null when it is null or exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def normalize_label(col: Column | str) -> Column:
    """Strip surrounding Unicode white space, then upper-case; blank becomes ''."""
    return F.upper(strip_white_space(col))
