"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.session import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; component is the smallest id reachable.

    Each round gives an id the smallest label among its neighbours and then the label
    of that label, so long chains shorten by halves. Minima are combined before they
    are shuffled, which keeps an id with very many neighbours cheap. The result reads
    a table of ``scratch``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = scratch.save(both, f"{name}-links")
    labels = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")),
                          f"{name}-0")
    rounds = 0
    while True:
        rounds += 1
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        target = labels.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        new = scratch.save(
            labels.join(near, "id").join(target, "label")
            .select("id", F.least("near", "jump").alias("label"), (F.least("near", "jump") < F.col("label")).alias("moved")),
            f"{name}-{rounds}")
        labels = new.select("id", "label")
        if new.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
