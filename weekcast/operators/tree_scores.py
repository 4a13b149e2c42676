"""Predictions of stored tree models as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def tree_score(nodes: Sequence[dict], columns: Sequence[str]) -> Column:
    """The value of the leaf that a row reaches from node 0.

    A feature below a node's threshold leads to its ``yes`` node, any other to
    ``no``.  Null features and those without a column count as 0.
    """
    by_number = {node["node"]: node for node in nodes}

    def below(number: int) -> Column:
        node = by_number[number]
        if "value" in node:
            return F.lit(float(node["value"]))
        name = node["feature"]
        value = F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in columns else F.lit(0.0)
        return F.when(value < float(node["threshold"]), below(node["yes"])).otherwise(
            below(node["no"]))

    return below(0)


def forest_score(trees: Sequence[Sequence[dict]], columns: Sequence[str]) -> Column:
    """Sum of the trees' values, in their order."""
    return reduce(lambda total, tree: total + tree_score(tree, columns), trees, F.lit(0.0))
