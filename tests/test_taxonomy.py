"""Test breed and color classification rules against manually derived expected values."""

import pytest

from homeward.errors import InputError
from homeward.functions.breeds import KeywordRule, RewriteRule
from homeward.operators import taxonomy
from homeward.operators.catalog import build_catalog_document
from homeward.operators.staging import stage_stays
from homeward.operators.training import build_training_table
from homeward.sources.breed_rules import MAX_RULES, BreedRules
from tests.support import collect_sorted_rows, make_stays_df, table

RULES = BreedRules.built_in()
BULLY = "Pit Bull / Bully"
MIXED = "Mixed Breed (General)"

# Maps each raw dog breed to its expected (display name, training group, form group).
DOG_BREEDS = {
    "Lab/Pit Bull": ("Labrador Retriever Mix", BULLY, "Labrador / Retriever"),
    "Golden Retriever": (
        "Golden Retriever",
        "Labrador / Retriever",
        "Labrador / Retriever",
    ),
    "Amstaff": ("American Staffordshire Terrier", BULLY, BULLY),
    "Staffordshire Bull Terrier": ("Staffordshire Terrier Bull Terrier", BULLY, BULLY),
    "Chihuahua Shorthair Mix": ("Chihuahua Mix", "Small Breed", "Small Breed"),
    "Miniature Pinscher": ("Min Pin", "Small Breed", "Small Breed"),
    "Chow Chow": ("Chow", "Other", "Other"),
    "Chow Chow Mix": ("Chow Mix", MIXED, MIXED),
    "Black/Tan Hound Mix": ("Black Mix", "Hound", MIXED),
    "Border Collie & Akita": ("Border Collie Mix", "Working Breed", "Herding Breed"),
    "Anatol Shepherd Mix": ("Anatol Shepherd Mix", "German Shepherd", MIXED),
    "Bull Terrier": ("Bull Terrier", BULLY, "Terrier (non-bully)"),
    "Redbone Hound": ("Redbone Hound", "Other", "Hound"),
    "Standard Poodle": ("Standard Poodle", "Small Breed", "Other"),
    "Pbgv": ("Petit Basset Griffon Vendeen", "Hound", "Other"),
    "Wire Hair Fox Terrier": (
        "Wirehaired Fox Terrier",
        "Terrier (non-bully)",
        "Terrier (non-bully)",
    ),
    "Siamese": ("Siamese", "Cat", "Other"),
}

COLORS = {
    "Black": ["Black/White", "blk & wht", "Black/Tri", "Pink,Black"],
    "White": ["White/Black"],
    "Tricolor": ["Black/White/Tan", "Tortie Point", "Calico"],
    "Brown": ["Brown/Chocolate/Liver", "Seal\t Point", "Sable/White", "Agouti"],
    "Brindle": ["White/Brown Brindle"],
    "Gray / Blue": ["Lynx Point", "Lilac Point"],
    "Cream / Yellow": ["Flame Point", "Blue Point", "Calico Point", "Golden"],
    "Orange / Red": ["Orange Tabby"],
    "Other": ["Pink", "Unknown", "Blackish", "Black-White"],
    "Unknown": [None, " "],
}


def make_breeds_df(spark, breeds, species="Dog"):
    return table(
        spark,
        [(species, breed) for breed in breeds],
        "animal_type string, breed string",
    )


def test_built_in_breed_rules(spark):
    comparison_df = taxonomy.compare_form_and_training_features(
        make_breeds_df(spark, DOG_BREEDS), RULES
    )
    actual = collect_sorted_rows(
        comparison_df, "breed", "display_breed", "training_group", "form_group"
    )
    assert {row[0]: row[1:] for row in actual} == DOG_BREEDS


def test_cats_map_to_cat_group_unless_breed_is_unknown(spark):
    classes_df = taxonomy.summarize_breed_classes(
        make_breeds_df(spark, ["Beagle", None], "Cat"), RULES
    )
    assert collect_sorted_rows(classes_df, "breed_group", "rule_no") == [
        ("Cat", None),
        ("Unknown", None),
    ]


def test_crossbreed_is_flagged_as_mix_in_form_but_not_training_features(spark):
    comparison_df = taxonomy.compare_form_and_training_features(
        make_breeds_df(spark, ["Beagle/Whippet"]), RULES
    )
    assert collect_sorted_rows(
        comparison_df, "training_is_mix", "form_is_mix", "differs"
    ) == [(0, 1, True)]


def test_rewrites_apply_literally_in_order_at_word_boundaries(spark):
    rewrites = (
        RewriteRule("st.", "saint"),
        RewriteRule("", "x"),
        RewriteRule("saint", r"$1\ holy"),
        RewriteRule("a a", "b"),
    )
    cases = {
        "St. Bo": r"$1\ Holy Bo",
        "Stx Bo": "Stx Bo",
        "St.Bo": "St.bo",
        "Ésaint": "Ésaint",
        "𠀀saint": "𠀀saint",
        "Saint_1": "Saint_1",
        "Xa A A": "Xa B",
        "Bo  Bo\tBo Bob-Bob\\Bo": "Bo Bob-bob / Bo",
    }
    cleaned_df = taxonomy.with_clean_breed(make_breeds_df(spark, cases), rewrites)
    assert dict(collect_sorted_rows(cleaned_df, "breed", "breed_clean")) == cases


def test_coverage_reports_shadowed_and_unmatched_rules(spark):
    keywords = (
        KeywordRule(1, "pug", True, "Pure"),
        KeywordRule(2, "pu", False, "Part"),
        KeywordRule(3, "(", False, "Dead"),
    )
    coverage_df = taxonomy.compute_rule_coverage(
        make_breeds_df(spark, ["Pug", "Pug", "Puggle", "Akita"]),
        BreedRules((), keywords, ()),
    )
    assert collect_sorted_rows(
        coverage_df, "rule_no", "matched_stays", "decided_stays"
    ) == [(1, 2, 2), (2, 3, 1), (3, 0, 0)]


def test_empty_rule_set_defaults_to_other(spark):
    empty_rules = BreedRules((), (), ())
    assert collect_sorted_rows(
        taxonomy.summarize_breed_classes(make_breeds_df(spark, ["Pug"]), empty_rules)
    ) == [("Dog", "Pug", "Other", None, 1)]
    assert (
        taxonomy.compute_rule_coverage(
            make_breeds_df(spark, ["Pug"]), empty_rules
        ).count()
        == 0
    )


def test_rule_tables_at_size_limit_are_supported(spark):
    rewrites = tuple(RewriteRule(f"kind{i}", f"kind{i + 1}") for i in range(MAX_RULES))
    keywords = tuple(
        KeywordRule(i, f"kind{i + 1}", True, f"group {i}") for i in range(MAX_RULES)
    )
    classes_df = taxonomy.summarize_breed_classes(
        make_breeds_df(spark, ["Kind0"]), BreedRules(rewrites, keywords, ())
    )
    assert collect_sorted_rows(classes_df, "breed_clean", "rule_no") == [
        (f"Kind{MAX_RULES}", MAX_RULES - 1)
    ]


def test_oversized_rule_tables_are_rejected_not_truncated(spark):
    rules_df = spark.range(MAX_RULES + 1).toDF("rule_no")
    with pytest.raises(InputError, match="breed rules"):
        BreedRules.from_tables(rules_df, rules_df)


def test_color_families(spark):
    expected = {color: family for family, colors in COLORS.items() for color in colors}
    families_df = taxonomy.with_color_family(
        table(spark, [(color,) for color in expected], "color string")
    )
    assert dict(collect_sorted_rows(families_df)) == expected


def test_missing_color_maps_to_other_in_training_table(spark):
    training_df = build_training_table(
        stage_stays(make_stays_df(spark, {"color": None, "age_upon_intake": None})),
        RULES,
    )
    columns = (
        "color",
        "color_primary",
        "age_in_days",
        "age_bucket",
        "is_puppy_kitten",
        "is_senior",
    )
    assert collect_sorted_rows(training_df, *columns) == [
        ("Unknown", "Other", None, "Unknown", 0, 0)
    ]


def test_standardize_requires_breed_and_color_but_not_species(spark):
    input_df = table(spark, [("Lab", "Tan")], "breed string, color string")
    assert collect_sorted_rows(
        taxonomy.standardize(input_df, RULES), "breed_group"
    ) == [("Labrador / Retriever",)]
    with pytest.raises(InputError, match="color"):
        taxonomy.standardize(input_df.drop("color"), RULES)


def test_oversized_catalog_is_rejected_not_truncated(spark):
    with pytest.raises(InputError, match="do not fit"):
        build_catalog_document(
            build_training_table(stage_stays(make_stays_df(spark, {})), RULES),
            max_bytes=10,
        )
