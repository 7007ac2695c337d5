"""The option catalog: the lists of values that the intake form offers, as one nested document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif

from homeward.errors import InputError
from homeward.functions.breeds import display_breed
from homeward.functions.sql import sql_explode_rows, sql_list, sql_string
from homeward.operators.sizing import materialize_with_size
from homeward.schemas import SPECIES, UNKNOWN


def build_catalog_document(
    training_df: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Build the catalog as a single row. Breeds and colors are nested by species, with both keys always present.

    Options are deduplicated in parallel, so only distinct values reach the single task that builds the document.
    ``max_bytes`` lets a caller reject a catalog that is too large for its form.
    """
    choices_df = training_df.withColumn(
        "selected_breed", nullif(display_breed(training_df.breed_clean), lit(UNKNOWN))
    )
    options = materialize_with_size(_unpivot_choices(choices_df).distinct())
    if max_bytes is not None and options.size_bytes > max_bytes:
        raise InputError(
            f"{options.count:,} options do not fit one catalog; add rewrites that merge breed spellings"
        )

    def build_items_sql(list_name: str) -> str:
        return (
            f"sort_array(collect_list(item) FILTER (WHERE list_name = '{list_name}'))"
        )

    def build_species_struct_sql(category: str) -> str:
        fields = (
            build_items_sql(f"{category}.{species}") + f" AS {species}"
            for species in SPECIES
        )
        return f"struct({', '.join(fields)})"

    return options.rows.selectExpr(
        f"array{sql_list(SPECIES)} AS animal_types",
        f"{build_species_struct_sql('breeds')} AS breeds",
        f"{build_species_struct_sql('colors')} AS colors",
        f"{build_items_sql('intake_types')} AS intake_types",
        f"{build_items_sql('intake_conditions')} AS intake_conditions",
    )


def flatten_catalog(catalog_df: DataFrame) -> DataFrame:
    """Flatten the catalog to ``list_name``, 1-based ``item_position``, ``item`` and ``list_size``."""
    nested_names = [
        f"{category}.{species}"
        for category in ("breeds", "colors")
        for species in SPECIES
    ]
    list_names = ["animal_types", *nested_names, "intake_types", "intake_conditions"]
    return (
        catalog_df.selectExpr(
            sql_explode_rows(
                {"list_name": sql_string(name), "items": name} for name in list_names
            )
        )
        .selectExpr("list_name", "items", "size(items) AS list_size")
        .selectExpr("list_name", "list_size", "posexplode(items) AS (place, item)")
        .selectExpr("list_name", "place + 1 AS item_position", "item", "list_size")
    )


def find_values_outside_catalog(
    forms_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return submitted values missing from the catalog, with their submission count and latest submission time."""
    submitted_df = (
        _unpivot_choices(forms_df, "submitted_at")
        .groupBy("list_name", "item")
        .agg(
            count("*").alias("form_count"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )
    unmatched_df = submitted_df.join(
        flatten_catalog(catalog_df), ["list_name", "item"], "left_anti"
    )
    return unmatched_df.withColumnRenamed("item", "form_value")


def _unpivot_choices(choices_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the choice columns to one ``list_name`` and ``item`` row per selected value."""
    species_sql = f"if(animal_type IN {sql_list(SPECIES)}, animal_type, NULL)"
    item_col_by_list = {
        "'animal_types'": "animal_type",
        f"concat('breeds.', {species_sql})": "selected_breed",
        f"concat('colors.', {species_sql})": "color_primary",
        "'intake_types'": "intake_type",
        "'intake_conditions'": "intake_condition",
    }
    unpivoted_df = choices_df.selectExpr(
        *passthrough_cols,
        sql_explode_rows(
            {"list_name": name, "item": item_col}
            for name, item_col in item_col_by_list.items()
        ),
    )
    return unpivoted_df.filter("list_name IS NOT NULL AND item IS NOT NULL")
