"""Pre-order traversal of reply trees of any depth and width.

An Euler tour enters and exits each message once. Each step points to its predecessor, so the tour is a linked list,
and pointer jumping computes its prefix sums in a logarithmic number of joins. No step has two successors, which keeps
those joins free of skew even if one message has most of the replies.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from homeward.operators.ordering import with_position_and_lag
from homeward.runtime import materialize, get_shuffle_partitions


def with_reply_order(replies: DataFrame) -> DataFrame:
    """Add the tree ``root``, ``depth`` and 1-based ``position`` to each ``message`` that has a ``parent``.

    Ids must be unique within a ``scope``, with no nulls and no cycles. Positions follow a depth-first pre-order
    traversal that visits siblings in ascending id order.
    """
    keyed = replies.select(
        "scope", "message", "parent", struct("scope", "parent").alias("family")
    )
    siblings = materialize(
        with_position_and_lag(keyed, "family", ["message"], "message").drop("family")
    )
    entries = siblings.selectExpr(
        "scope",
        "message",
        "parent",
        "coalesce(previous_message, parent)",
        "position = 1",
    )
    last_replies = siblings.filter("position = group_size").selectExpr(
        "scope", "parent AS message", "message AS last"
    )
    exits = siblings.join(last_replies, ["scope", "message"], "left").selectExpr(
        "scope", "message", "NULL", "coalesce(last, message)", "last IS NULL"
    )
    euler_tour = entries.union(exits).toDF(
        "scope", "message", "parent", "before", "before_enters"
    )
    steps = euler_tour.withColumn("enters", isnotnull("parent")).selectExpr(
        "*",
        "if(enters, 1L, 0L) AS position",
        "if(enters, 1L, -1L) AS depth",
        "false AS settled",
    )
    steps, has_unsettled = materialize(steps), True
    while has_unsettled:
        steps, has_unsettled = _pointer_jump(steps)
    return steps.filter("enters").selectExpr(
        "scope", "message", "parent", "before AS root", "depth", "position"
    )


def _pointer_jump(steps: DataFrame) -> tuple[DataFrame, bool]:
    """Run one round of pointer jumping and return the updated steps and whether any are still unsettled.

    Each round doubles the span of the tour summed by each step. A root has no entry step, so it terminates the list.
    """
    state = "struct(before, before_enters, position, depth, settled) AS earlier"
    previous = steps.selectExpr(
        "scope", state, "message AS before", "enters AS before_enters"
    ).hint("shuffle_hash")
    updates = {
        "before": coalesce("earlier.before", "before"),
        "before_enters": coalesce("earlier.before_enters", "before_enters"),
        "position": col("position") + zeroifnull("earlier.position"),
        "depth": col("depth") + zeroifnull("earlier.depth"),
        "settled": coalesce("earlier.settled", lit(True)),
    }
    jumped = (
        steps.filter("NOT settled")
        .join(previous, ["scope", "before", "before_enters"], "left")
        .withColumns(updates)
    )
    all_steps = jumped.select(steps.columns).union(steps.filter("settled"))
    unsettled = Observation()
    partitions = get_shuffle_partitions(steps.sparkSession)
    result = materialize(
        all_steps.coalesce(partitions).observe(
            unsettled, count_if(~col("settled")).alias("count")
        )
    )
    return result, unsettled.get["count"] > 0
