"""Connected components for graphs of any size and diameter.

In each iteration, every task contracts its partition of the edges to one root per local component. A node
that appears in several partitions links their roots, and those links become the edges of the next iteration.
Roots are chosen by a hash seeded with the iteration number, which removes a constant fraction of the nodes
each time, so even a long chain converges in a logarithmic number of iterations (randomised contraction;
Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import salted_join
from skytally.sources.scratch import checkpoint, checkpoint_in_loop

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At or below this many edges, finish in a single task to avoid a long tail of small iterations.
TASK_EDGES_SETTING = "spark.skytally.edgesPerTask"
_TASK_EDGES = 250_000


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node in their component, given edges (src[i], dst[i])."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in one partition's edges to the lowest-ranked node in its local component."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    rank_order = np.argsort(
        np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    )
    encoded = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order] = encoded.indices.to_numpy()
    nodes = encoded.dictionary
    roots = _label_components(len(nodes), *np.split(node_indices, 2))
    yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _contract_edges(edges: DataFrame, n_edges: int, step: int) -> DataFrame:
    """Return each node with a sorted array of its local `roots`, at most one per partition."""
    node_type = dict(edges.dtypes)["a"]
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({step}, a) AS rank_a", f"xxhash64({step}, b) AS rank_b"
    )
    if n_edges <= int(
        edges.sparkSession.conf.get(TASK_EDGES_SETTING, str(_TASK_EDGES))
    ):
        partitioned = ranked.repartition(1)
    else:
        # Any partitioning is correct, so rebalancing can split a high-degree node's edges to keep tasks small.
        partitioned = ranked.selectExpr("*", "greatest(rank_a, rank_b) AS owner").hint(
            "rebalance", "owner"
        )
    local_roots = partitioned.mapInArrow(
        _find_local_roots, f"node {node_type}, root {node_type}"
    )
    return checkpoint_in_loop(
        local_roots.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        ),
        step,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `component`, identified by one of its nodes.

    Nodes must be non-null strings or integers. Use a self-loop to include an isolated node in the result.
    """
    edges = checkpoint(edges)
    levels, n_edges = [], edges.count()
    for step in count():
        contracted = _contract_edges(edges, n_edges, step)
        levels.append(contracted.selectExpr("node", "roots[0] AS component"))
        n_edges = contracted.selectExpr("sum(size(roots) - 1)").first()[0]
        if not n_edges:
            break
        edges = contracted.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        ).distinct()
    labels = levels.pop()
    for step, level in enumerate(reversed(levels)):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        joined = salted_join(
            level, label_mapping, ["component"], "left", spread_by=["node"]
        )
        labels = checkpoint_in_loop(
            joined.selectExpr("node", "coalesce(merged, component) AS component"), step
        )
    return labels
