"""Connected components of a link table by alternating large-star and small-star steps.

Every round rewires each node to the smallest node it knows, until all nodes of a component point
at its smallest. Links only ever shrink in number. Each round is written to the checkpoint folder
that all executors share, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (node > root): rewire neighbours to the smallest node around each node.

    The large step moves a node's larger neighbours, the small step its smaller ones and itself.
    """
    if large:
        around = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        around = links
    least = around.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    if large:
        moved = joined.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))
        )
    return moved.where("node > root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``root``) with ``root`` < ``node``.

    ``links`` has two columns of comparable ids in any order. Null ids, self links and repeated links
    change nothing. Nodes that are the smallest of their component, and nodes without links, have no
    row. An empty table gives an empty table.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(a.isNotNull() & b.isNotNull())
        .where("node > root")
        .distinct()
        .checkpoint()
    )
    digest = None
    while True:
        now = current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")), F.sum(F.col("root").cast("decimal(38,0)"))
        ).first()
        if now == digest or now[0] == 0:
            return current
        digest = now
        current = _star(_star(current, large=True), large=False).checkpoint()
