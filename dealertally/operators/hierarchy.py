"""Traversal of a tree stored as parent pointers."""

from __future__ import annotations

from pyspark.sql import DataFrame

_ANCESTORS_SQL = """
    WITH RECURSIVE walk (node, ancestor, parent, path) MAX RECURSION LEVEL 1000000 AS (
        SELECT node, node, parent, array(node) FROM {tree}
        UNION ALL
        SELECT walk.node, above.node, above.parent, array_append(path, above.node)
        FROM walk JOIN {tree} above ON above.node = walk.parent AND NOT array_contains(path, above.node)
    )
    SELECT node, ancestor, size(path) - 1 AS steps FROM walk
"""


def ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor``, along with the distance in ``steps``.

    Traversal stops at a null or unknown parent, or just before a cycle would revisit a node.
    """
    return nodes.sparkSession.sql(
        _ANCESTORS_SQL, tree=nodes.select(node_col, parent_col).toDF("node", "parent")
    )
