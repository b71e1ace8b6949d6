"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each edge is a (`node`, `parent`) row with `parent` < `node`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from courtsight.llm.corpus import join_lookup
from courtsight.llm.scratch import store
from courtsight.sources.folders import Folder


def connected_components(edges: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Return an edge from each node to its component's root (smallest node). Roots get no row.

    The edge count never grows, and each step halves the length of a path. Neighbours are never
    collected in one place, so there is no limit on node degree.
    """
    edges = store(edges.distinct(), "edges", scratch)
    while not _is_star_forest(edges):
        edges = store(_large_star(edges), "edges", scratch)
        edges = store(_small_star(edges), "edges", scratch)
    return edges


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components in memory and return the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    relinked = join_lookup(edges, grandparents, ["parent"], "left")
    return relinked.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked = join_lookup(edges, _get_min_parents(edges), ["node"])
    relinked = relinked.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
