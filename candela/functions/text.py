"""Whitespace handling for typed ticker lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        c, F.lit(f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"), F.lit("")
    )


def is_blank(c: Column) -> Column:
    """True for null, empty or whitespace-only strings."""
    return c.isNull() | (strip_unicode_space(c) == F.lit(""))
