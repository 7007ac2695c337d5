"""Map free-text coat colors to a small set of color families."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
)

from homeward.functions.choice import first_match
from homeward.functions.text import SPACE
from homeward.schemas import OTHER, UNKNOWN

TRICOLOR = "Tricolor"

# Coat patterns that determine the family by substring match. The first one listed takes precedence.
COAT_PATTERNS = {
    "brindle": "Brindle",
    "tortie": TRICOLOR,
    "torbie": TRICOLOR,
    "lynx": "Gray / Blue",
    "seal point": "Brown",
    "flame point": "Cream / Yellow",
    "lilac point": "Gray / Blue",
    "point": "Cream / Yellow",
    "sable": "Brown",
    "agouti": "Brown",
    "tricolor": TRICOLOR,
    "calico": TRICOLOR,
}

# Keywords for each color family, matched as whole words.
COLOR_FAMILY_KEYWORDS = {
    "Black": ("blk", "black"),
    "White": ("wht", "white"),
    "Brown": ("brn", "brown", "chocolate", "liver"),
    "Tan": ("tan", "fawn", "buff"),
    "Gray / Blue": ("gray", "grey", "blue", "silver"),
    "Orange / Red": ("red", "orange", "apricot"),
    "Cream / Yellow": ("cream", "yellow", "gold", "golden"),
    TRICOLOR: ("tri",),
}

_WORD_SEPARATORS = "/&,"


def normalize_color(color: Column) -> Column:
    """Lowercase and collapse whitespace, as ``extract_color_words`` and ``color_family`` expect."""
    return regexp_replace(lower(color), f"{SPACE}+", " ")


def extract_color_words(normalized: Column) -> Column:
    """Extract the color family keywords from a normalized color, in order of appearance."""
    pattern = "|".join(
        word for keywords in COLOR_FAMILY_KEYWORDS.values() for word in keywords
    )
    return regexp_extract_all(
        normalized,
        lit(f"(?:^|[ {_WORD_SEPARATORS}])({pattern})(?![^ {_WORD_SEPARATORS}])"),
        1,
    )


def color_family(normalized: Column, color_words: Column) -> Column:
    """Classify a color by coat pattern, else as tricolor if three or more families match, else by first keyword."""
    family_keywords = {
        family: lit(list(keywords))
        for family, keywords in COLOR_FAMILY_KEYWORDS.items()
    }
    family_count = sum(
        arrays_overlap(color_words, keywords).cast("int")
        for keywords in family_keywords.values()
    )
    first_word = get(color_words, 0)
    return first_match(
        [
            (normalized.isNull() | (trim(normalized) == ""), UNKNOWN),
            *(
                (normalized.contains(pattern), family)
                for pattern, family in COAT_PATTERNS.items()
            ),
            ((size(color_words) >= 3) & (family_count >= 3), TRICOLOR),
            *(
                (array_contains(keywords, first_word), family)
                for family, keywords in family_keywords.items()
            ),
        ]
    ).otherwise(OTHER)
