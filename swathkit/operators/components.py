"""Connected components of a graph of any size and diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize, get_tuning_value


def label_nodes(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node ID in its component, in memory within a single task.

    Nodes are numbered from 0, and link ``i`` connects ``a[i]`` and ``b[i]``.
    """
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def _label_small_graph(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[label_nodes(len(nodes), *np.split(endpoints, 2))],
        }
    )


def map_to_components(
    df: DataFrame, components: Lookup, node_col: str, salt_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its component ID. Isolated nodes keep their own ID."""
    joined = components.renamed(node=node_col).join_to(df, salt_by, "left")
    return joined.withColumn(node_col, F.coalesce("component", node_col)).drop(
        "component"
    )


def contract_links(links: DataFrame, components: Lookup) -> DataFrame:
    """Replace both endpoints of each link with their component IDs and drop the resulting self-loops."""
    return map_to_components(
        map_to_components(links, components, "a", "b"), components, "b", "a"
    ).filter("a != b")


def _relabel_by_min_node(components: Lookup) -> Lookup:
    min_nodes = Lookup.of(
        components.table.groupBy("component").agg(F.min("node").alias("least")),
        ["component"],
    )
    return Lookup.of(
        min_nodes.join_to(components.table, "node").selectExpr(
            "node", "least AS component"
        ),
        ["node"],
    )


def connected_components(links: DataFrame, links_per_task: int | None = None) -> Lookup:
    """Map every linked ``node`` to its ``component``, identified by the component's minimum node ID.

    ``links`` has the bigint columns ``a`` and ``b``. The graph is contracted until it fits in one task: each node is
    relabelled to the node with the lowest hash among itself and its neighbours, and self-loops are dropped. Each
    iteration is expected to remove at least a quarter of the nodes, regardless of topology (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The neighbours of a high-degree node are only aggregated, never
    collected. The result does not depend on ``links_per_task``.
    """
    if links_per_task is None:
        links_per_task = get_tuning_value(links.sparkSession, "linksPerTask")
    contractions = []
    links = materialize(links.filter("a != b").select("a", "b"))
    while links.count() > links_per_task:
        seed = F.lit(len(contractions))
        min_hash_node = F.when(
            F.xxhash64("a", seed) < F.xxhash64("b", seed), F.col("a")
        ).otherwise(F.col("b"))
        candidates = links.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("offer", F.xxhash64("offer", seed)).alias("component")
        )
        contractions.append(Lookup.of(mapping, ["node"]))
        contracted = contract_links(links, contractions[-1])
        links = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = links.groupBy().applyInArrow(
        _label_small_graph, "node bigint, component bigint"
    )
    components = Lookup.of(labels, ["node"])
    for mapping in reversed(contractions):
        members = mapping.table.selectExpr("node AS member", "component AS node")
        labels = map_to_components(members, components, "node", "member").selectExpr(
            "member AS node", "node AS component"
        )
        components = Lookup.of(labels, ["node"])
    return _relabel_by_min_node(components) if contractions else components
