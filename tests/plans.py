"""What Spark did to answer a query, from its final plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def broadcast_rows(df: DataFrame) -> int:
    """Rows sent to all tasks at once, after ``df`` was run."""
    rows, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "BroadcastExchange":
            rows += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return rows


def fixed_exchanges(df: DataFrame) -> int:
    """Exchanges whose number of partitions adaptive execution leaves as it is."""
    return df._jdf.queryExecution().sparkPlan().toString().count("REPARTITION_BY_NUM")
