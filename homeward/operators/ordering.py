"""Distributed row numbers, ranks and running totals that never process a large group in a single task.

A window function needs each of its groups in a single task. Here the rows are range-partitioned by
sort key, the window is evaluated per group within each range, and a small carryover table supplies the
totals of the preceding ranges. The rows are shuffled only once, for the window.
Inputs measured as small enough for one task use a single range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    size,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from homeward.operators.joins import lookup_join, null_safe_join
from homeward.operators.sizing import Measured, can_broadcast, materialize_with_size
from homeward.runtime import materialize, get_shuffle_partitions

RANGE_ID = "_slice"

# With this many sampled keys per range, range sizes vary by about 20%.
_SAMPLES_PER_RANGE = 32
# In-memory size of a bitmap index page: 64 words, a 16-bit count per word, and row overhead.
_PAGE_BYTES = 64 * (8 + 2) + 96

# Columns or expressions, each sorted ascending with nulls first.
type SortOrder = Sequence[str | Column]


def assign_range_ids(measured: Measured, order_by: SortOrder) -> DataFrame:
    """Add ``RANGE_ID``, which is non-decreasing in sort order, without shuffling the rows.

    There is one range per shuffle partition. Boundaries are sampled from sort keys whose hash is a multiple of a stride,
    so they are deterministic across readers and retries. Each row's range is found by binary search.
    """
    sort_key = struct(
        *(struct(sort_col).alias(f"_{i}") for i, sort_col in enumerate(order_by))
    )
    keyed_df = measured.rows.withColumn("_key", sort_key)
    num_ranges = get_shuffle_partitions(measured.rows.sparkSession)
    stride = max(1, measured.count // (_SAMPLES_PER_RANGE * num_ranges))
    sample_df = keyed_df.filter(f"pmod(xxhash64(_key), {stride}) = 0").selectExpr(
        "sort_array(collect_set(_key)) AS keys"
    )
    boundaries_sql = f"filter(keys, (key, number) -> number > 0 AND number % ceil(size(keys) / {num_ranges}) = 0) AS keys"
    boundaries_df = materialize(sample_df.selectExpr(boundaries_sql))
    ranged_df = keyed_df.withColumn(RANGE_ID, lit(0))
    for power in reversed(
        range(boundaries_df.select(size("keys")).first()[0].bit_length())
    ):
        candidate_id = col(RANGE_ID) + 2**power
        meets_lower_bound = get(boundaries_df.scalar(), candidate_id - 1) <= col("_key")
        ranged_df = ranged_df.withColumn(
            RANGE_ID, when(meets_lower_bound, candidate_id).otherwise(col(RANGE_ID))
        )
    return ranged_df.drop("_key")


def with_running_totals(
    df: DataFrame | Measured,
    order_by: SortOrder,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` for each of ``value_cols``.

    The values must not be null, and ``order_by`` must be unique within a group.
    """
    measured = materialize_with_size(df)
    local_window = Window.partitionBy(*group_cols, RANGE_ID)
    local_sums = _window_sum_exprs(
        "running", value_cols, _cumulative_window(local_window, order_by)
    ) | _window_sum_exprs("total", value_cols, local_window)
    if measured.fits_one_task:
        return (
            _coalesce_to_single_range(measured.rows)
            .withColumns(local_sums)
            .drop(RANGE_ID)
        )

    ranged_df = assign_range_ids(measured, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    cross_range_sums = _window_sum_exprs(
        "running", value_cols, _cumulative_window(group_window, [RANGE_ID])
    ) | _window_sum_exprs("total", value_cols, group_window)
    subtotals_df = (
        _get_boundary_rows(ranged_df, group_cols)
        .groupBy(*group_cols, RANGE_ID)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    carryover_exprs = {
        f"_other_{prefix}_{value_col}": cross_range_sums[f"{prefix}_{value_col}"]
        - col(value_col)
        for prefix in ("running", "total")
        for value_col in value_cols
    }
    carryover_df = subtotals_df.withColumns(carryover_exprs).drop(*value_cols)
    total_exprs = {
        name: local_sum + zeroifnull(f"_other_{name}")
        for name, local_sum in local_sums.items()
    }
    return (
        _join_range_carryover(ranged_df, carryover_df, group_cols)
        .withColumns(total_exprs)
        .drop(RANGE_ID, *carryover_exprs)
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    counted_df = with_running_totals(
        df.withColumn("_one", lit(1)), order_by, ["_one"], group_cols
    )
    return counted_df.select(
        *df.columns, expr(f"running__one + {start - 1}L").alias(output_col)
    )


def with_row_numbers_by_key(df: DataFrame, output_col: str, key_col: str) -> DataFrame:
    """Number the rows 1..N in the order of a unique, non-null integer ``key_col``, without sorting them.

    The keys are packed into a bitmap index of 64-bit words, which has 1/64 as many rows as a table with
    dense keys. A row's number is the count of set bits up to and including its own. Each word matches at most
    64 rows, so the join to the index cannot be skewed. Contiguous keys need no join at all, and closely
    spaced keys use a smaller paged index, which avoids shuffling the rows as long as it can be broadcast.
    """
    word_id = expr(f"shiftright(CAST(`{key_col}` AS BIGINT), 6) AS _word")
    bit_offset_sql = f"CAST(`{key_col}` & 63 AS INT)"
    bitmap_df = df.groupBy(word_id).agg(
        expr(f"bit_or(shiftleft(1L, {bit_offset_sql})) AS _bits"),
        F.min(key_col).alias("first"),
        F.max(key_col).alias("last"),
    )
    key_stats = Observation()
    counted_df = bitmap_df.withColumn("size", bit_count("_bits"))
    stat_exprs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("size").alias("size"),
    )
    bitmap = materialize_with_size(
        counted_df.observe(key_stats, *stat_exprs).drop("first", "last")
    )
    if bitmap.count:
        min_key = key_stats.get["first"]
        max_key = key_stats.get["last"]
        if max_key - min_key + 1 == key_stats.get["size"]:
            return df.withColumn(output_col, col(key_col).cast("long") - min_key + 1)
        paged_bytes = (max_key // 4096 - min_key // 4096 + 1) * _PAGE_BYTES
        if paged_bytes < bitmap.size_bytes and can_broadcast(
            df.sparkSession, paged_bytes
        ):
            return _with_row_numbers_from_bitmap_pages(
                df.select("*", word_id), output_col, bit_offset_sql, bitmap.rows
            )
    index_df = with_running_totals(bitmap, ["_word"], ["size"]).selectExpr(
        "_word", "_bits", "running_size - size AS _base"
    )
    join_strategy = "broadcast" if bitmap.fits_broadcast else "shuffle_hash"
    joined_df = df.select("*", word_id).join(
        index_df.hint(join_strategy), "_word", "left"
    )
    row_number = expr(f"_base + bit_count(shiftleft(_bits, 63 - {bit_offset_sql}))")
    return joined_df.withColumn(output_col, row_number).drop("_word", "_bits", "_base")


def with_position_and_lag(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's ``position`` in its group, the ``group_size``, and the lagged value ``previous_<value_col>``."""
    ranged_df = assign_range_ids(materialize_with_size(df), [group_col, *order_by])
    group_window = Window.partitionBy(group_col)
    cross_range_window = group_window.orderBy(RANGE_ID)
    carryover_df = (
        _get_boundary_rows(ranged_df, [group_col])
        .groupBy(group_col, RANGE_ID)
        .agg(
            count("*").alias("size"),
            max_by(value_col, struct(*order_by)).alias("last_value"),
        )
        .select(
            group_col,
            RANGE_ID,
            (F.sum("size").over(cross_range_window) - col("size")).alias(
                "_rows_before"
            ),
            F.sum("size").over(group_window).alias("_rows_in_all"),
            lag("last_value").over(cross_range_window).alias("_value_before"),
        )
    )

    local_window = Window.partitionBy(group_col, RANGE_ID)
    ordered_window = local_window.orderBy(*order_by)
    local_row_number = F.row_number().over(ordered_window)
    output_exprs = {
        "position": local_row_number + zeroifnull("_rows_before"),
        "group_size": coalesce("_rows_in_all", count("*").over(local_window)),
        f"previous_{value_col}": when(
            local_row_number == 1, col("_value_before")
        ).otherwise(lag(value_col).over(ordered_window)),
    }
    return (
        _join_range_carryover(ranged_df, carryover_df, [group_col])
        .withColumns(output_exprs)
        .select(*df.columns, *output_exprs)
    )


def with_descending_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    salt_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each group by ``value_col`` descending, nulls first. Ties share a rank and leave gaps.

    Only distinct values are sorted, so a large tie adds no sorting cost. ``salt_cols`` names
    columns that distinguish tied rows, used to salt the join.
    """
    order_by = [isnotnull(value_col), -col(value_col)]
    measured = materialize_with_size(df)
    if measured.fits_one_task:
        rank = F.rank().over(
            Window.partitionBy(*group_cols, RANGE_ID).orderBy(*order_by)
        )
        return (
            _coalesce_to_single_range(measured.rows)
            .withColumn(output_col, rank.cast("long"))
            .drop(RANGE_ID)
        )

    value_counts_df = measured.rows.groupBy(*group_cols, value_col).agg(
        count("*").alias("tied")
    )
    ranks_df = with_running_totals(
        value_counts_df, order_by, ["tied"], group_cols
    ).select(*group_cols, value_col, expr("running_tied - tied + 1").alias(output_col))
    return lookup_join(measured.rows, ranks_df, [*group_cols, value_col], salt_cols)


def get_top_rows(
    df: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``row_position``. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(RANGE_ID).orderBy(*order_by))
    return (
        _coalesce_to_single_range(df.orderBy(*order_by).limit(limit))
        .withColumn("row_position", row_number)
        .drop(RANGE_ID)
    )


def _with_row_numbers_from_bitmap_pages(
    df: DataFrame, output_col: str, bit_offset_sql: str, bitmap_df: DataFrame
) -> DataFrame:
    """Number rows by looking up ``_word`` in pages of 64 consecutive words, each page with one join key and running total."""
    page_id = expr("shiftright(_word, 6) AS _page")
    slot_sql = "int(_word & 63)"
    bits_by_slot = expr(
        f"map_from_entries(collect_list(struct({slot_sql}, _bits))) AS by_slot"
    )
    pages_df = (
        bitmap_df.filter("_word IS NOT NULL")
        .groupBy(page_id)
        .agg(bits_by_slot, F.sum("size").alias("size"))
    )
    dense_pages_df = pages_df.selectExpr(
        "_page",
        "size",
        "transform(sequence(0, 63), n -> coalesce(by_slot[n], 0L)) AS _bits",
    )
    prefix_sum_sql = "(counts, bits) -> array_append(counts, smallint(element_at(counts, -1) + bit_count(bits)))"
    index_df = with_running_totals(dense_pages_df, ["_page"], ["size"]).selectExpr(
        "_page",
        "_bits",
        "running_size - size AS _base",
        f"aggregate(_bits, array(0S), {prefix_sum_sql}) AS _before",
    )
    joined_df = df.select("*", page_id).join(broadcast(index_df), "_page", "left")
    row_number = expr(
        f"_base + _before[{slot_sql}] + bit_count(shiftleft(_bits[{slot_sql}], 63 - {bit_offset_sql}))"
    )
    return joined_df.withColumn(output_col, row_number).drop(
        "_page", "_word", "_bits", "_base", "_before"
    )


def _coalesce_to_single_range(small_df: DataFrame) -> DataFrame:
    return small_df.coalesce(1).withColumn(RANGE_ID, spark_partition_id())


def _get_boundary_rows(ranged_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows of each range's first and last group, the only groups that can span multiple ranges."""
    if not group_cols:
        return ranged_df
    group_key = struct(*group_cols)
    boundary_groups_df = ranged_df.groupBy(RANGE_ID).agg(
        array(F.min(group_key), F.max(group_key)).alias("ends")
    )
    return null_safe_join(
        ranged_df,
        broadcast(boundary_groups_df.selectExpr(RANGE_ID, "inline(ends)")),
        [*group_cols, RANGE_ID],
        "semi",
    )


def _join_range_carryover(
    ranged_df: DataFrame, carryover_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Repartition by range and join ``carryover_df``, which is safe to broadcast as it has at most two rows per range."""
    repartitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), RANGE_ID
    )
    return null_safe_join(
        repartitioned_df, broadcast(carryover_df), [*group_cols, RANGE_ID], "left"
    )


def _cumulative_window(window: WindowSpec, order_by: SortOrder) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _window_sum_exprs(
    prefix: str, value_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    return {
        f"{prefix}_{value_col}": F.sum(value_col).over(window)
        for value_col in value_cols
    }
