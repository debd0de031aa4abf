"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every end of the links ``a``, ``b``.

    Every node links its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes. That takes about as many
    rounds as the logarithm of the longest path; a star is done at once.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a != b").distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(smallest, "a")
        links = (
            lower.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
