"""Connected components of a link table, without bringing links together in one task or on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.sources.workspace import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links(src, dst)`` that isn't the smallest of its component: ``id`` and ``component``.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its smallest one, then
    its smaller neighbours. Components become stars around their smallest id in a logarithmic number of rounds.
    Both inputs of each join are plain shuffles, so adaptive execution can split an id with very many links.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = links.where("src > dst").distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("dst", "src").toDF("src", "dst"))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least")).checkpoint()
        large = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        large = large.where("src > dst").distinct().checkpoint()
        least = large.groupBy("src").agg(F.min("dst").alias("least")).checkpoint()
        small = large.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        links = small.union(least.toDF("src", "dst")).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.toDF("id", "component")
