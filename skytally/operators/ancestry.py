"""Resolve the topmost ancestor of each node in a parent-child hierarchy."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import salted_join
from skytally.sources.scratch import checkpoint, checkpoint_in_loop


def with_top_ancestor(
    nodes: DataFrame, scope_col: str, node_col: str, parent_col: str
) -> DataFrame:
    """Add each node's topmost ancestor within its scope as `top`, the distance to it as `depth`, and `is_rooted`.

    `is_rooted` is true if the topmost ancestor has no parent, and false if it references a missing parent. Nodes
    in or below a cycle get a null `top` and `depth`. Node ids must be unique within their scope.

    Uses pointer jumping: in each iteration, an unresolved node adopts the state of its next ancestor, doubling
    the distance covered. Depth d therefore takes about log2(d) joins, and a scope is never collected into one
    task. Every unresolved acyclic chain resolves at least one node per iteration, so once an iteration makes no
    progress, only cycles remain.
    """
    input_cols = [f"`{name}`" for name in nodes.columns]
    state = checkpoint(
        nodes.selectExpr(
            "*",
            f"{node_col} AS top",
            "0L AS depth",
            f"{parent_col} IS NULL AS is_rooted",
            f"{parent_col} AS _next",
        )
    )
    is_unresolved = F.col("_next").isNotNull()
    prev_n_unresolved = None
    for step in count():
        unresolved = state.filter(is_unresolved)
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            break
        ancestors = state.selectExpr(
            scope_col,
            "struct(top, depth, is_rooted, _next) AS _found",
            f"{node_col} AS _next",
        )
        updated = salted_join(
            unresolved, ancestors, [scope_col, "_next"], "left", spread_by=[node_col]
        ).selectExpr(
            *input_cols,
            "coalesce(_found.top, top) AS top",
            "depth + coalesce(_found.depth + 1, 0) AS depth",
            "coalesce(_found.is_rooted, false) AS is_rooted",
            "_found._next AS _next",
        )
        state = checkpoint_in_loop(
            state.filter(~is_unresolved).unionByName(updated), step
        )
        prev_n_unresolved = n_unresolved
    return state.selectExpr(
        *input_cols,
        "if(_next IS NULL, top, NULL) AS top",
        "if(_next IS NULL, depth, NULL) AS depth",
        "is_rooted",
    )
