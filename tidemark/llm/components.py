"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node it is connected with, for each node of
    ``edges``, a written table with columns ``a`` and ``b``.

    Each round gives a node the smallest class around it and then that class's own
    class, so long chains take a number of rounds that grows with their logarithm.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    classes = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("class")), "classes")
    while True:
        near = (both.join(classes, both["b"] == classes["node"])
                .groupBy("a").agg(F.min("class").alias("near")))
        hooked = classes.join(near, classes["node"] == near["a"]).select(
            "node", "class", F.least("class", "near").alias("new"))
        # The old class follows too, so that whole trees move at once.
        moves = (hooked.select(F.col("class").alias("root"), "new").filter("new < root")
                 .groupBy("root").agg(F.min("new").alias("to")))
        moved = materialize(hooked.join(moves, hooked["class"] == moves["root"], "left").select(
            "node", F.col("class").alias("old"), F.least("new", "to").alias("class")), "classes")
        if moved.filter("class < old").isEmpty():
            return moved.select("node", "class")
        classes = moved.select("node", "class")
