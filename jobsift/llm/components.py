"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long); root is the component's smallest node.

    Each round a node takes the smallest root among its neighbours, then that
    root's own root, so paths shorten by half or better.  Rounds end when
    nothing changes.  Every round's table is written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        offered = (
            both.join(roots, both["b"] == roots["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("offer"))
        )
        nearer = roots.join(offered, "node").select("node", "root", F.least("root", "offer").alias("new"))
        of_root = roots.select(F.col("node").alias("new"), F.col("root").alias("further"))
        moved = stored(
            nearer.join(of_root, "new", "left").select(
                "node", F.coalesce("further", "new").alias("root"), (F.coalesce("further", "new") < F.col("root")).alias("moved")
            )
        )
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
