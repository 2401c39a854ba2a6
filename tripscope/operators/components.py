"""Connected components of a large set of links, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.sources.sinks import materialize, materialize_at, remove_stored, shared_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that links reach: (``node``, ``component``).

    ``links`` has two columns of node numbers; direction, repeats and self-links do not
    matter, and NULLs link nothing. Nodes that are the smallest of their component, and
    nodes without links, are not returned. Each round ties the neighbours of a node to the
    smallest of them, first upwards and then downwards, until every component is a star. The
    links are stored after each round, so a lost executor repeats one round at most, and no
    node's links are ever gathered in one place.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    path = shared_work_dir(spark, "links")
    edges = materialize_at(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower")).distinct(),
        path,
    )
    digest = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lower"))).first()
    while digest[0]:
        both = edges.union(edges.select("lower", "node"))
        # Roots are stored before they meet the links, so that Spark can split a hub's links.
        roots = materialize(both.groupBy("node").agg(F.least(F.min("lower"), "node").alias("root")), "roots")
        up = (
            both.join(roots, "node").where("lower > node")
            .select(F.col("lower").alias("node"), F.col("root").alias("lower")).distinct()
        )
        roots = up.groupBy("node").agg(F.min("lower").alias("root"))
        down = up.join(roots, "node").where("lower != root").select(F.col("lower").alias("node"), "root")
        new_path = shared_work_dir(spark, "links")
        edges = materialize_at(
            down.union(roots.select("node", "root")).distinct().toDF("node", "lower"), new_path
        )
        remove_stored(spark, path)
        path = new_path
        before, digest = digest, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lower"))).first()
        if digest == before:
            break
    return edges.toDF("node", "component")
