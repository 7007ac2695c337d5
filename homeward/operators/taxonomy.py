"""Breed group and color family classification for stays, plus rule diagnostics.

Rules are compiled into column expressions, which avoids a join and any skew from a dominant breed.
The reports aggregate stays by spelling first, so the rules are evaluated once per spelling.
"""

from functools import cache, lru_cache
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    lit,
    lower,
    when,
)

from homeward.functions import breeds, colors
from homeward.functions.breeds import KeywordRule, RewriteRule
from homeward.functions.choice import struct_array_literal
from homeward.functions.text import strip
from homeward.operators.barriers import add_codegen_barrier
from homeward.runtime import create_literal_df
from homeward.schemas import CAT, OTHER, UNKNOWN, require_columns
from homeward.sources.breed_rules import BreedRules

_KEYWORD_FIELDS = (
    "rule_no bigint, keyword string, whole_text boolean, breed_group string"
)

# Rewrites are nested expressions, so a long list is split across projections to limit expression depth.
_REWRITES_PER_STEP = 24


def standardize(stays: DataFrame, rules: BreedRules) -> DataFrame:
    """Add ``breed_clean``, ``breed_group`` and ``color_primary``. The species column is optional."""
    require_columns(stays, ["breed", "color"], "standardizing breeds and colors")
    classified_df = with_training_group(
        with_clean_breed(add_codegen_barrier(stays), rules.rewrites), rules.training
    )
    return with_color_family(add_codegen_barrier(classified_df.drop("rule_no")))


def with_clean_breed(stays: DataFrame, rewrites: tuple[RewriteRule, ...]) -> DataFrame:
    """Add ``breed_clean``, the normalized spelling of ``breed``."""
    canonical_expr, rewrite_exprs, final_expr = _breed_normalization_exprs(rewrites)
    stays = stays.withColumn("breed_clean", canonical_expr)
    for rewrite_expr in rewrite_exprs:
        stays = add_codegen_barrier(stays.withColumn("breed_clean", rewrite_expr))
    return stays.withColumn("breed_clean", final_expr)


def with_training_group(
    stays: DataFrame, keywords: tuple[KeywordRule, ...]
) -> DataFrame:
    """Add the ``breed_group`` for ``breed_clean`` and the ``rule_no`` of the keyword rule that assigned it, if any.

    Unknown breeds map to Unknown and all remaining cats map to Cat, overriding the keyword rules.
    """
    species = (
        col("animal_type")
        if "animal_type" in stays.columns
        else lit(None).cast("string")
    )
    group_override = when(col("_lowered") == UNKNOWN.lower(), UNKNOWN).when(
        _is_cat(species), CAT
    )
    return _with_breed_group(stays, lower("breed_clean"), group_override, keywords)


def with_form_group(
    forms: DataFrame, breed_col: str, keywords: tuple[KeywordRule, ...]
) -> DataFrame:
    """Add the ``breed_group`` that the intake form assigns to the display name in ``breed_col``."""
    group_override = when(_is_cat(col("animal_type")), CAT)
    return _with_breed_group(
        forms, lower(strip(col(breed_col))), group_override, keywords
    ).drop("rule_no")


def with_color_family(stays: DataFrame) -> DataFrame:
    """Add ``color_primary``, the color family derived from ``color``."""
    for name, expr in _color_normalization_exprs().items():
        stays = stays.withColumn(name, expr)
    return stays.drop("_folded", "_words")


def summarize_breed_spellings(staged_df: DataFrame, rules: BreedRules) -> DataFrame:
    """Return the normalized spelling and stay count for each staged breed."""
    return _count_spellings(staged_df, rules).select("breed", "breed_clean", "stays")


def summarize_breed_classes(staged_df: DataFrame, rules: BreedRules) -> DataFrame:
    """Return the training group, applied rule and stay count for each species and normalized breed."""
    spellings = _count_spellings(staged_df, rules, "animal_type")
    clean_breeds = spellings.groupBy("animal_type", "breed_clean").agg(
        F.sum("stays").alias("stays")
    )
    classified_df = with_training_group(clean_breeds, rules.training)
    return classified_df.select(
        "animal_type", "breed_clean", "breed_group", "rule_no", "stays"
    )


def summarize_color_families(staged_df: DataFrame) -> DataFrame:
    """Return the color family and stay count for each staged color."""
    counts = staged_df.groupBy("color").agg(count("*").alias("stays"))
    return with_color_family(counts).select("color", "color_primary", "stays")


def compute_rule_coverage(staged_df: DataFrame, rules: BreedRules) -> DataFrame:
    """Count the stays each training rule matches and the stays it classifies, to find unused and shadowed rules."""
    spellings = with_training_group(
        _count_spellings(staged_df, rules, "animal_type"), rules.training
    )
    breed_lower = col("lowered")
    matched_rules = array(
        *(
            when(breeds.keyword_matches(breed_lower, rule), rule.rule_no)
            for rule in rules.training
        )
    )
    coverage = (
        spellings.selectExpr(
            "lower(breed_clean) AS lowered", "rule_no AS decided_by", "stays"
        )
        .withColumn("rule_no", explode_outer(matched_rules.cast("array<bigint>")))
        .filter("rule_no IS NOT NULL")
        .groupBy("rule_no")
        .agg(
            F.expr("sum(stays) AS matched_stays"),
            F.expr("sum(if(decided_by = rule_no, stays, 0)) AS decided_stays"),
        )
    )
    keywords = create_literal_df(
        staged_df.sparkSession, rules.training, _KEYWORD_FIELDS
    )
    return (
        keywords.drop("whole_text")
        .join(coverage, "rule_no", "left")
        .fillna(0, ["matched_stays", "decided_stays"])
    )


def compare_form_and_training_features(
    cohort: DataFrame, rules: BreedRules
) -> DataFrame:
    """Compare training features with intake form features for each species and breed in the adoption cohort."""
    breed = col("breed")
    display_breed = col("display_breed")
    training_features = with_training_group(
        _count_spellings(cohort, rules, "animal_type"), rules.training
    ).select(
        "animal_type",
        "breed",
        breeds.display_breed(col("breed_clean")).alias("display_breed"),
        col("breed_group").alias("training_group"),
        "stays",
    )
    return (
        with_form_group(training_features, "display_breed", rules.form)
        .withColumns(
            {
                "training_is_mix": breeds.mix_flag(breed),
                "form_is_mix": breeds.mix_flag(display_breed),
            }
        )
        .selectExpr(
            "animal_type",
            "breed",
            "display_breed",
            "training_group",
            "breed_group AS form_group",
            "training_is_mix",
            "form_is_mix",
            "training_group != breed_group OR training_is_mix != form_is_mix AS differs",
            "stays",
        )
    )


def _count_spellings(
    staged_df: DataFrame, rules: BreedRules, *group_cols: str
) -> DataFrame:
    counts = (
        staged_df.fillna(UNKNOWN, "breed")
        .groupBy(*group_cols, "breed")
        .agg(count("*").alias("stays"))
    )
    return with_clean_breed(counts, rules.rewrites)


def _with_breed_group(
    df: DataFrame,
    breed_lower: Column,
    group_override: Column,
    keywords: tuple[KeywordRule, ...],
) -> DataFrame:
    """Assign ``breed_group`` from the first matching keyword rule, unless ``group_override`` is non-null."""
    rule = col("_rule")
    return (
        df.withColumn("_lowered", breed_lower)
        .withColumn(
            "_rule", when(group_override.isNull(), _first_matching_rule(keywords))
        )
        .withColumns(
            {
                "breed_group": coalesce(group_override, rule.breed_group, lit(OTHER)),
                "rule_no": rule.rule_no,
            }
        )
        .drop("_lowered", "_rule")
    )


def _is_cat(species: Column) -> Column:
    return lower(species) == CAT.lower()


@lru_cache(maxsize=8)
def _breed_normalization_exprs(
    rewrites: tuple[RewriteRule, ...],
) -> tuple[Column, list[Column], Column]:
    """Build the normalization steps. Already normalized breeds pass through as null to short-circuit the rewrites."""
    breed = col("breed")
    breed_clean = col("breed_clean")
    canonical_expr = when(breeds.is_already_standard(breed, rewrites), None).otherwise(
        breeds.canonicalize_breed(breed)
    )
    rewrite_exprs = [
        breeds.rewrite_breed(breed_clean, batch)
        for batch in batched(rewrites, _REWRITES_PER_STEP)
    ]
    return (
        canonical_expr,
        rewrite_exprs,
        coalesce(breeds.format_breed(breed_clean), breed),
    )


@lru_cache(maxsize=8)
def _first_matching_rule(keywords: tuple[KeywordRule, ...]) -> Column:
    return get(
        struct_array_literal(keywords, _KEYWORD_FIELDS),
        breeds.first_matching_rule_index(col("_lowered"), keywords),
    )


@cache
def _color_normalization_exprs() -> dict[str, Column]:
    normalized_color = col("_folded")
    return {
        "_folded": colors.normalize_color(col("color")),
        "_words": colors.extract_color_words(normalized_color),
        "color_primary": colors.color_family(normalized_color, col("_words")),
    }
