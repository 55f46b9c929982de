"""Tokenizing expressions that stay inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITE_SPACE_RUN = r"[^" + WHITE_SPACE_CLASS[1:-1] + r"]+"


def whitespace_tokens(col: Column) -> Column:
    """Array of the pieces between runs of Unicode white space, empty pieces dropped."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit("(" + NON_WHITE_SPACE_RUN + ")"), 1)


def space_split_keep_empty(col: Column) -> Column:
    """Split at every plain space, keeping every empty piece (SQL ``split`` rule)."""
    return F.split(col, " ", -1)


def space_split_drop_trailing(col: Column) -> Column:
    """Split at every plain space and drop trailing empty pieces.

    A line made only of spaces gives no token; an empty line gives one empty
    token; leading or doubled spaces give empty tokens.
    """
    stripped = F.regexp_replace(col, r" +\z", "")
    return F.when((col != "") & (stripped == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, " ", -1))


def unicode_letters(col: Column) -> Column:
    """Array of the Unicode letters of a text, one code point each."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(r"(\p{L})"), 1)
