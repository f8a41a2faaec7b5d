"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from foliomill.functions.reshape import explode_mappings
from foliomill.llm.arrays import MB, coalesce_batches
from foliomill.sources.parquet import write_table
from foliomill.sources.scratch import materialize, new_scratch_path


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(a, b)`` edges with its ``component``, the minimum reachable id.

    Each iteration contracts the edges within every task, finds each node's minimum neighbour, and
    rewires both endpoints of every edge towards those, until only star graphs remain. Path lengths
    shrink geometrically. A high-degree node costs one row per task in the aggregation, and adaptive
    query execution handles its skew in the joins.
    """
    a = col("a")
    b = col("b")
    scratch_dir = new_scratch_path(pairs.sparkSession, "components")
    for iteration in count():
        # A checkpoint would retain the joins' size estimate, whose digit count triples every pass.
        contracted = pairs.select("a", "b").mapInArrow(
            _contract_edges, "a long, b long"
        )
        edges = write_table(contracted, scratch_dir, f"pass-{iteration}")
        neighbours = edges.select(explode(array(a, b)).alias("node"), "b").groupBy(
            "node"
        )
        labels = materialize(
            neighbours.agg(F.min(b).alias("component"), F.max(b).alias("highest"))
        )
        if labels.filter(col("component") < col("highest")).isEmpty():
            return labels.select("node", "component")
        for endpoint in ("a", "b"):
            endpoint_labels = labels.select(
                col("node").alias(endpoint), col("component").alias(f"of_{endpoint}")
            )
            edges = edges.join(endpoint_labels, endpoint)
        min_label = least("of_a", "of_b")
        max_label = greatest("of_a", "of_b")
        rewired = edges.select(
            explode_mappings(
                [{"a": a, "b": min_label}, {"a": max_label, "b": min_label}]
            )
        )
        pairs = rewired.filter(a != b).distinct()


def find_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's minimum reachable id, for in-memory edges over nodes numbered from 0."""
    parents = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of edges to a spanning forest linking each node to its minimum-id root."""
    for edges in coalesce_batches(batches, 8 * MB):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_components(*np.split(local_ids, 2), len(nodes))]
        yield pa.record_batch({"a": nodes[roots < nodes], "b": roots[roots < nodes]})
