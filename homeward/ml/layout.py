"""Feature vector layout: one slot per category level, then one per numeric feature with its imputation value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, zip_longest

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from homeward.functions.sql import sql_explode_rows, sql_double, sql_string
from homeward.operators.joins import lookup_join
from homeward.operators.ordering import with_row_numbers
from homeward.operators.quantiles import compute_exact_quantiles
from homeward.runtime import create_literal_df, map_concurrently, materialize
from homeward.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, UNKNOWN

VECTOR_COLUMN = "features"

# Levels are prefixed because Spark ML uses them as slot names, rejects an empty name and reserves one other.
_LEVEL_SEPARATOR = "="
# Longer vectors stay sparse, since a dense vector stores every slot for every row.
_MAX_DENSE_SLOTS = 1_000


@dataclass(frozen=True)
class Features:
    """Allowlist of a model's input columns. Ids, raw text and targets are deliberately omitted."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def present_in(self, df: DataFrame) -> "Features":
        """Return the subset of features that are columns of ``df``."""
        columns = set(df.columns)
        return Features(
            tuple(name for name in self.categorical if name in columns),
            tuple(name for name in self.numeric if name in columns),
        )


CLASSIFIER_FEATURES = Features(CATEGORICAL_FEATURES, NUMERIC_FEATURES)
REGRESSOR_FEATURES = Features(
    tuple(
        "color" if name == "color_primary" else name for name in CATEGORICAL_FEATURES
    ),
    NUMERIC_FEATURES,
)
CATEGORICAL_ONLY = Features(CATEGORICAL_FEATURES, ())
NUMERIC_ONLY = Features((), NUMERIC_FEATURES)


@dataclass(frozen=True)
class FeatureSlot:
    """A one-hot indicator for a category ``level`` or, if that is None, a numeric feature with its ``fill_value``."""

    feature: str
    level: str | None
    fill_value: float | None
    row_count: int


def feature_layout(
    df: DataFrame, features: Features = CLASSIFIER_FEATURES
) -> DataFrame:
    """Return each zero-based ``slot`` with its ``feature`` and its ``level`` or ``fill_value`` (the exact median)."""
    (counts,) = _value_counts(df, features, ["1"])
    slots = with_row_numbers(
        _slot_rows(counts, features), "slot", ["feature_no", "level"], start=0
    )
    return slots.selectExpr("CAST(slot AS INT)", "feature", "level", "fill_value")


def fit_slots(
    df: DataFrame, features: Features, weight: str = "1"
) -> list[FeatureSlot]:
    """Fit the layout and return it as a list of slots. Every level gets a slot, however rare.

    ``weight`` is a SQL expression for each row's frequency weight.
    """
    return fit_layouts(df, features, [weight])[0]


def fit_layouts(
    df: DataFrame, features: Features, weights: Sequence[str]
) -> list[list[FeatureSlot]]:
    """Compute ``fit_slots`` for each of ``weights`` in one pass. A null weight excludes the row from that layout."""

    def collect_slots(counts: DataFrame) -> list[FeatureSlot]:
        slots = sorted(
            _slot_rows(counts, features).collect(),
            key=lambda row: (row.feature_no, row.level),
        )
        return [
            FeatureSlot(row.feature, row.level, row.fill_value, row.row_count)
            for row in slots
        ]

    return map_concurrently(
        df.sparkSession, collect_slots, _value_counts(df, features, weights)
    )


def encoding_stages(spark: SparkSession, slots: list[FeatureSlot]) -> list[Transformer]:
    """Build the pipeline stages that encode raw features as a sparse vector. They are saved with the model.

    Each categorical feature costs one lookup per row, regardless of cardinality. Unseen levels encode as all zeros.
    """
    by_feature = groupby(
        (slot for slot in slots if slot.level is not None), lambda slot: slot.feature
    )
    levels = {
        feature: [_LEVEL_SEPARATOR + slot.level for slot in group]
        for feature, group in by_feature
    }
    fill_values = {
        slot.feature: slot.fill_value for slot in slots if slot.level is None
    }
    level_cols, index_cols, vector_cols = (
        [f"{feature}__{suffix}" for feature in levels]
        for suffix in ("level", "index", "slots")
    )
    select_exprs = [
        *(
            f"concat('{_LEVEL_SEPARATOR}', {_categorical_expr(feature)}) AS {feature}__level"
            for feature in levels
        ),
        *(
            f"coalesce({_numeric_expr(name)}, {sql_double(fill)}, 0D) AS {name}__slot"
            for name, fill in fill_values.items()
        ),
    ]
    levels_df = create_literal_df(
        spark,
        zip_longest(*levels.values()),
        ", ".join(f"{name} string" for name in level_cols),
    )
    indexer = StringIndexer(
        inputCols=level_cols,
        outputCols=index_cols,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    indexer = indexer.fit(levels_df)
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        indexer,
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True).fit(
            indexer.transform(levels_df)
        ),
        VectorAssembler(
            inputCols=[*vector_cols, *(f"{name}__slot" for name in fill_values)],
            outputCol=VECTOR_COLUMN,
        ),
    ]


def densify_vectors(encoded: DataFrame, num_slots: int) -> DataFrame:
    """Convert feature vectors to dense unless they are too long. Sparse vectors need a search at every tree node."""
    return (
        encoded.withColumn(
            VECTOR_COLUMN, array_to_vector(vector_to_array(VECTOR_COLUMN))
        )
        if num_slots <= _MAX_DENSE_SLOTS
        else encoded
    )


def level_columns(encoded: DataFrame) -> dict[str, int]:
    """Map each category index column added by ``encoding_stages`` to its number of fitted levels."""
    index_fields = (field for field in encoded.schema if field.name.endswith("__index"))
    return {
        field.name: len(field.metadata["ml_attr"]["vals"]) - 1 for field in index_fields
    }


def numeric_columns(encoded: DataFrame) -> list[str]:
    """Return the names of the imputed numeric columns added by ``encoding_stages``."""
    return [name for name in encoded.columns if name.endswith("__slot")]


def slot_features(stages: Sequence[Transformer]) -> list[str]:
    """Return the source feature name for each slot of the vector produced by ``encoding_stages``."""
    _, indexer, _, assembler, *_ = stages
    widths = zip_longest(
        assembler.getInputCols(), map(len, indexer.labelsArray), fillvalue=1
    )
    return [name.rpartition("__")[0] for name, width in widths for _ in range(width)]


def compute_fill_values(training: DataFrame) -> dict[str, float | None]:
    """Compute the exact median of each numeric feature."""
    return {slot.feature: slot.fill_value for slot in fit_slots(training, NUMERIC_ONLY)}


def impute(
    df: DataFrame, fill_values: Mapping[str, float | None], key_col: str
) -> DataFrame:
    """Select the key and classifier features, imputing categories with Unknown and numbers with ``fill_values``."""
    return df.selectExpr(
        key_col,
        *(f"{_categorical_expr(name)} AS {name}" for name in CATEGORICAL_FEATURES),
        *(
            f"coalesce({_numeric_expr(name)}, {sql_double(fill_values[name])}) AS {name}"
            for name in NUMERIC_FEATURES
        ),
    )


def sparse_entries(df: DataFrame, layout: DataFrame, key_col: str) -> DataFrame:
    """Return the non-zero entries of each row's feature vector. Levels missing from the layout are dropped."""
    entries = _unpivot_features(df, CLASSIFIER_FEATURES, key_col).filter(
        "level IS NOT NULL OR value != 0"
    )
    joined = lookup_join(entries, layout, ["feature", "level"], [key_col], "inner")
    return joined.selectExpr(
        key_col, "slot", "feature", "coalesce(value, 1D) AS slot_value"
    )


def category_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the row count and share of each category level between the training table and requests."""
    combined = training.selectExpr(*CATEGORICAL_FEATURES, "true AS trains").union(
        requests.selectExpr(*CATEGORICAL_FEATURES, "false")
    )
    counts = materialize(
        _unpivot_features(combined, CATEGORICAL_ONLY, "trains")
        .groupBy("feature", "level")
        .agg(
            expr("count_if(trains) AS training_rows"),
            expr("count_if(NOT trains) AS request_rows"),
        )
    )
    totals = counts.groupBy("feature").agg(
        F.sum("training_rows").alias("trained"), F.sum("request_rows").alias("sent")
    )
    # One row per feature, so the size of this broadcast is fixed.
    return counts.join(broadcast(totals), "feature").selectExpr(
        *counts.columns,
        "try_divide(training_rows, trained) AS training_share",
        "try_divide(request_rows, sent) AS request_share",
        "training_rows = 0 AS unseen",
    )


def _value_counts(
    df: DataFrame, features: Features, weights: Sequence[str]
) -> list[DataFrame]:
    """Compute the ``frequency`` of every feature value in a single pass, returning one DataFrame per weight."""
    group_cols = ["feature_no", "feature", "level", "value"]
    weight_cols = [f"weight_{i}" for i in range(len(weights))]
    weight_exprs = (
        f"{weight} AS {name}" for weight, name in zip(weights, weight_cols, strict=True)
    )
    unpivoted = _unpivot_features(
        df.selectExpr(*features.names, *weight_exprs), features, *weight_cols
    )
    counts = materialize(
        unpivoted.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in weight_cols)
        )
    )
    return [
        counts.filter(f"{name} IS NOT NULL").selectExpr(
            *group_cols, f"{name} AS frequency"
        )
        for name in weight_cols
    ]


def _slot_rows(counts: DataFrame, features: Features) -> DataFrame:
    """Build one row per slot from the feature value counts, without assigning slot indices."""
    group_cols = ["feature_no", "feature"]
    levels = counts.filter("level IS NOT NULL").selectExpr(
        *group_cols, "level", "frequency AS row_count"
    )

    # Zero-frequency placeholders ensure every numeric feature gets a slot, even if it has no values.
    placeholders = create_literal_df(
        counts.sparkSession,
        [(features.names.index(name), name, None, 0) for name in features.numeric],
        "feature_no int, feature string, value double, frequency bigint",
    )
    numeric_counts = (
        counts.filter("value IS NOT NULL").drop("level").unionByName(placeholders)
    )
    medians = compute_exact_quantiles(
        numeric_counts, {"fill_value": 0.5}, group_cols
    ).withColumnRenamed("value_count", "row_count")
    return levels.unionByName(medians, allowMissingColumns=True)


def _unpivot_features(
    df: DataFrame, features: Features, *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with a categorical ``level`` or a numeric ``value``."""
    explode_expr = sql_explode_rows(
        {
            "feature_no": feature_no,
            "feature": sql_string(name),
            "level": (
                _categorical_expr(name)
                if name in features.categorical
                else "string(NULL)"
            ),
            "value": (
                _numeric_expr(name) if name in features.numeric else "double(NULL)"
            ),
        }
        for feature_no, name in enumerate(features.names)
    )
    return df.selectExpr(*passthrough_cols, explode_expr)


def _categorical_expr(feature: str) -> str:
    return f"coalesce({feature}, '{UNKNOWN}')"


def _numeric_expr(feature: str) -> str:
    return f"nanvl(try_cast({feature} AS DOUBLE), NULL)"
