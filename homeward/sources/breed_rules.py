"""Breed rules, loaded from a shelter's two lookup tables or from the built-in defaults."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from homeward.functions.breeds import KeywordRule, RewriteRule
from homeward.runtime import collect_at_most, map_concurrently
from homeward.sources import common_breeds

REWRITE_SCHEMA = "rule_no bigint, find_text string, new_text string"
KEYWORD_SCHEMA = "rule_no bigint, taxonomy string, keyword string, whole_text boolean, breed_group string"

# Rules are compiled into column expressions, so cap their number to limit plan size.
MAX_RULES = 2_000


@dataclass(frozen=True)
class BreedRules:
    """Spelling rewrites in application order, and two sets of keyword rules in priority order.

    Training and the intake form use different breed taxonomies.
    """

    rewrites: tuple[RewriteRule, ...]
    training: tuple[KeywordRule, ...]
    form: tuple[KeywordRule, ...]

    @classmethod
    def from_tables(
        cls, rewrites_df: DataFrame, keywords_df: DataFrame
    ) -> "BreedRules":
        """Load rules from DataFrames matching ``REWRITE_SCHEMA`` and ``KEYWORD_SCHEMA``."""
        rewrite_rows, keyword_rows = map_concurrently(
            rewrites_df.sparkSession, _collect_sorted_rules, [rewrites_df, keywords_df]
        )

        def get_taxonomy_rules(taxonomy: str) -> tuple[KeywordRule, ...]:
            return tuple(
                KeywordRule(row.rule_no, row.keyword, row.whole_text, row.breed_group)
                for row in keyword_rows
                if row.taxonomy == taxonomy
            )

        rewrite_rules = tuple(
            RewriteRule(row.find_text, row.new_text) for row in rewrite_rows
        )
        return cls(
            rewrite_rules, get_taxonomy_rules("training"), get_taxonomy_rules("form")
        )

    @classmethod
    def built_in(cls) -> "BreedRules":
        """Return default rules covering common dog and cat breeds, for shelters without custom rules."""
        return cls(
            tuple(RewriteRule(*pair) for pair in common_breeds.REWRITES),
            _build_keyword_rules(common_breeds.TRAINING_GROUPS),
            _build_keyword_rules(common_breeds.FORM_GROUPS),
        )


def _collect_sorted_rules(rules: DataFrame) -> list[Row]:
    return sorted(
        collect_at_most(rules, MAX_RULES, "breed rules"), key=lambda row: row.rule_no
    )


def _build_keyword_rules(
    groups: Iterable[common_breeds.BreedGroup],
) -> tuple[KeywordRule, ...]:
    rules = (
        (keyword, group.whole_text, group.name)
        for group in groups
        for keyword in group.keywords
    )
    return tuple(
        KeywordRule(rule_no, *rule) for rule_no, rule in enumerate(rules, start=1)
    )
