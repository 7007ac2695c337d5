"""Spelling normalization, keyword matching and display names for free-text breeds."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from homeward.functions.choice import first_match
from homeward.functions.numbers import indicator
from homeward.functions.text import WORD_CHARACTER, trim_to_null, collapse_whitespace
from homeward.schemas import UNKNOWN

_REPEATED_WORD_PATTERN = (
    rf"(?<!{WORD_CHARACTER})({WORD_CHARACTER}++)(?: \1(?!{WORD_CHARACTER}))++"
)


class RewriteRule(NamedTuple):
    """Replaces whole-word matches of the lowercase ``find_text`` with ``new_text``."""

    find_text: str
    new_text: str


class KeywordRule(NamedTuple):
    """Assigns ``breed_group`` to breeds that contain ``keyword``, or equal it if ``whole_text`` is set."""

    rule_no: int
    keyword: str
    whole_text: bool
    breed_group: str


def canonicalize_breed(breed: Column) -> Column:
    """Lowercase, collapse whitespace and format crossbreeds as ``a / b``. Null or blank becomes ``unknown``."""
    breed_or_unknown = coalesce(trim_to_null(breed), lit(UNKNOWN))
    return collapse_whitespace(
        regexp_replace(lower(breed_or_unknown), r"[/&\\]", " / ")
    )


def is_already_standard(breed: Column, rewrites: Iterable[RewriteRule]) -> Column:
    """Check for plain capitalized words with no consecutive repeats or rewrite matches (fast path for most breeds)."""
    rewrite_pattern = "|".join(re.escape(rule.find_text) for rule in rewrites)
    return breed.rlike(
        rf"^(?:(?!(?i:{rewrite_pattern})(?![A-Za-z]))([A-Z][a-z]*+)(?: (?!\1\b|\z)|\z))++\z"
    )


def rewrite_breed(canonical_breed: Column, rewrites: Iterable[RewriteRule]) -> Column:
    """Apply the rewrite rules in order, each to the output of the previous one."""
    text = canonical_breed
    for find_text, new_text in rewrites:
        if find_text:
            text = regexp_replace(
                text,
                _whole_word_pattern(find_text),
                re.sub(r"[\\$]", r"\\\g<0>", new_text),
            )
    return text


def format_breed(rewritten_breed: Column) -> Column:
    """Collapse whitespace, deduplicate consecutive words and capitalize each word."""
    return initcap(
        regexp_replace(
            collapse_whitespace(rewritten_breed), _REPEATED_WORD_PATTERN, "$1"
        )
    )


def keyword_matches(breed_lower: Column, rule: KeywordRule) -> Column:
    """Check whether a lowercase breed matches the rule. Substring matches ignore word boundaries."""
    return (
        breed_lower == rule.keyword
        if rule.whole_text
        else contains(breed_lower, lit(rule.keyword))
    )


def first_matching_rule_index(
    breed_lower: Column, rules: Sequence[KeywordRule]
) -> Column:
    """Return the index of the first rule that matches a lowercase breed, or null if none does."""
    return first_match(
        (keyword_matches(breed_lower, rule), index) for index, rule in enumerate(rules)
    ).cast("int")


def mentions_mix(breed: Column) -> Column:
    """Check whether the breed contains ``mix``, ignoring case. A slash alone does not count."""
    return lower(breed).contains("mix")


def mix_flag(breed: Column) -> Column:
    """Return ``mentions_mix`` as a 1/0 flag."""
    return indicator(mentions_mix(breed))


def display_breed(breed_clean: Column) -> Column:
    """Return the display name for the intake form. A crossbreed is shown as a mix of its first breed."""
    first_breed = trim(substring_index(breed_clean, "/", 1))
    return (
        when(breed_clean.isNull(), UNKNOWN)
        .when(~breed_clean.contains("/"), breed_clean)
        .when(mentions_mix(first_breed), first_breed)
        .otherwise(concat(first_breed, lit(" Mix")))
    )


def primary_breed(breed: Column) -> Column:
    """Return the text before the first space as an approximate breed for exploratory analysis."""
    return substring_index(breed, " ", 1)


def _whole_word_pattern(text: str) -> str:
    """Build a whole-word regex for ``text``. The literal precedes the lookbehind to keep the search fast."""
    literal = re.escape(text)
    return f"{literal}(?<!{WORD_CHARACTER}{literal})(?!{WORD_CHARACTER})"
