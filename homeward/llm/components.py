"""Connected components of a graph with integer node IDs, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a partial aggregation and
a join that salts hot keys, so no task ever holds all neighbours of a node or an entire component.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from homeward.operators.joins import lookup_join
from homeward.operators.sizing import Measured, materialize_with_size


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = pairs_df.columns
    edges = materialize_with_size(
        _distinct_edges(
            pairs_df.select(
                greatest(src, dst).alias("high"), least(src, dst).alias("low")
            )
        )
    )
    while edges.count:
        min_neighbours = materialize_with_size(_min_neighbours(edges))
        observation = Observation()
        joined_df = lookup_join(
            edges.rows, min_neighbours.renamed("low", "lowest"), ["low"], ["high"]
        )
        rewired_df = joined_df.groupBy(
            "high", coalesce("lowest", "low").alias("low")
        ).agg(count("lowest").alias("moves"))
        large_star = materialize_with_size(
            rewired_df.observe(observation, F.sum("moves").alias("count")).drop("moves")
        )
        if min_neighbours.count == edges.count and not observation.get["count"]:
            break
        edges = materialize_with_size(_small_star(large_star))
    return edges.rows.toDF("node", "root")


def union_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find within a task, labelling each index with the smallest index in its component.

    ``labels`` is a previous result, or ``arange`` on the first call. Tasks use this to emit a spanning forest
    instead of every edge they find.
    """
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _small_star(edges: Measured) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges.rows, _min_neighbours(edges), ["high"], ["low"])
    return _distinct_edges(
        joined_df.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
    )


def _min_neighbours(edges: Measured) -> DataFrame:
    return edges.rows.groupBy("high").agg(F.min("low").alias("lowest"))


def _distinct_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter("high != low").distinct()
