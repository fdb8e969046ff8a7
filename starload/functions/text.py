"""Product-name cleaning as the product dimension stores names.

The rules run in a fixed order: strip surrounding whitespace, delete tabs, take
the brand from the first parenthesised group, then delete every group together
with the whitespace before it. All four are Java regular expressions evaluated
inside the JVM, so they stay in whole-stage code generation.

``F.trim`` is not used: it removes only spaces, while the names carry tabs,
CR/LF and Unicode spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as whitespace: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Leading or trailing run of whitespace; \A and \z anchor at the very ends, so a
# final line break is removed too.
SURROUNDING_WHITESPACE = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"

# A group is '(' then anything but ')' or a line feed, then ')'. CR may be inside.
FIRST_GROUP = r"\(([^)\n]*)\)"

# Every group with the whitespace run right before it.
GROUP_WITH_LEADING_SPACE = rf"{WHITESPACE}*\([^)\n]*\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind; NULL stays NULL."""
    return F.regexp_replace(_col(c), SURROUNDING_WHITESPACE, "")


def remove_tabs(c: Column | str) -> Column:
    """Delete every tab (U+0009) and leave nothing in its place."""
    return F.translate(_col(c), "\t", "")


def extract_brand(c: Column | str) -> Column:
    """Text inside the first parenthesised group; '' for '()', NULL when there is none.

    ``regexp_extract`` alone returns '' on no match, which would merge a missing
    brand with an empty one, so the match is tested first.
    """
    c = _col(c)
    return F.when(c.rlike(FIRST_GROUP), F.regexp_extract(c, FIRST_GROUP, 1))


def remove_parentheticals(c: Column | str) -> Column:
    """Delete every group and the whitespace just before it; nothing is stripped after."""
    return F.regexp_replace(_col(c), GROUP_WITH_LEADING_SPACE, "")


def clean_product_name(c: Column | str) -> tuple[Column, Column]:
    """Return ``(name, brand)`` of a raw product name, as the dimension stores them."""
    base = remove_tabs(strip_whitespace(c))
    return remove_parentheticals(base), extract_brand(base)
