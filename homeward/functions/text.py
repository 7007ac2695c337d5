"""Normalize free-text values and column headers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    trim,
    when,
)

# Every character with the Unicode White_Space property.
ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
# Including a letter above U+FFFF makes Java lookbehinds step by code point instead of by UTF-16 code unit.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_SIMPLE_TITLE_PATTERN = r"^[A-Z][a-z]*+(?:[ /&,'-]++[A-Z][a-z]*+)*+\z"
_SIMPLE_WORDS_PATTERN = r"^[A-Za-z]++(?: [A-Za-z]++)*+\z"
_HEADER_SEPARATORS = "[^a-z0-9]+"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` alone would leave tabs and non-breaking spaces.

    The cost grows with the set of trim characters, so ASCII-only text uses the smaller set.
    """
    is_ascii = length(text) == octet_length(text)
    return btrim(text, when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def trim_to_null(text: Column) -> Column:
    """Strip surrounding whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}++", " "))


def title_case(text: Column) -> Column:
    """Lowercase letters that follow a cased letter and capitalize all others, e.g. ``Black/White``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after each uncased character.
    """
    padded = regexp_replace(text, _UNCASED, "$0 ")
    return regexp_replace(initcap(padded), f"({_UNCASED}) ", "$1")


def clean_title(text: Column, usual: Sequence[str] = ()) -> Column:
    """Apply ``trim_to_null`` and then ``title_case``, with fast paths for common values.

    ``usual`` lists values that are known to be clean. Other well-formatted values cost a single regex match.
    """
    is_clean = rlike(text, lit(_SIMPLE_TITLE_PATTERN))
    return (
        when(text.isin(*usual) | is_clean if usual else is_clean, text)
        .when(rlike(text, lit(_SIMPLE_WORDS_PATTERN)), initcap(text))
        .otherwise(title_case(trim_to_null(text)))
    )


def normalize_header(header: Column) -> Column:
    """Normalize headers stored as column values to lowercase words joined by underscores."""
    return btrim(regexp_replace(lower(header), _HEADER_SEPARATORS, "_"), lit("_"))


def normalize_name(name: str) -> str:
    """Normalize a DataFrame column name using the same rules as ``normalize_header``."""
    return "_".join(word for word in re.split(_HEADER_SEPARATORS, name.lower()) if word)
