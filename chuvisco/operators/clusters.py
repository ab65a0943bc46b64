"""Catalog sites whose labelling boxes overlap, directly or through a chain.

Two sites are linked when both coordinate differences are below twice the box
half-width.  Sites at identical coordinates are one point (its smallest
``site_id`` stands for all of them).  Links between points are found through
small grid cells (see :func:`point_links`) so that a crowded cell costs work in
proportion to its points, not to their pairs.  Clusters are the connected
components of the links: each partition merges its own links, and what is still
apart is found with the alternating large-star / small-star rounds of Kiveris et
al. (2014), which converge in O(log^2 n) rounds whatever the length of the chains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_SCHEMA = "hi long, lo long"
LINK_DISTANCE = 0.1


def _cell(column, size: float):
    return F.floor(F.col(column) / F.lit(size)).cast("long")


# Sub-cell width: two sub-cells side by side span less than the link distance.
SUB_CELL = 0.04


def point_links(sites: DataFrame, distance: float = LINK_DISTANCE) -> tuple[DataFrame, DataFrame]:
    """(members, links): site -> point representative, and links (hi, lo) between points.

    Points are binned into sub-cells of ``SUB_CELL`` degrees.  Any two points of
    one sub-cell, or of two touching sub-cells, lie within the link distance,
    so each point links to its sub-cell's representative and touching sub-cells
    link their representatives, without looking at pairs.  Sub-cells two or
    three apart along one axis (and touching along the other) are linked when
    their facing extremes are within the distance: the double subtraction is
    monotone, so the extremes decide exactly.  Only sub-cells two or three apart
    along both axes compare their points pairwise.
    """
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.groupBy("latitude", "longitude").agg(F.min("site_id").alias("rep"))
    members = located.join(points, ["latitude", "longitude"]).select("site_id", "rep")
    binned = points.select("rep", "latitude", "longitude",
                           _cell("latitude", SUB_CELL).alias("ci"), _cell("longitude", SUB_CELL).alias("cj"))
    cells = binned.groupBy("ci", "cj").agg(
        F.min("rep").alias("cell_rep"),
        F.min("latitude").alias("lat_lo"), F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"), F.max("longitude").alias("lon_hi"))
    star = binned.join(cells.select("ci", "cj", "cell_rep"), ["ci", "cj"]).where(
        F.col("rep") != F.col("cell_rep")).select(F.col("rep").alias("hi"), F.col("cell_rep").alias("lo"))

    reach = int(distance // SUB_CELL) + 1
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                        for di in range(-reach, reach + 1) for dj in range(-reach, reach + 1)
                        if (di, dj) > (0, 0)])
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in cells.columns]).withColumn("o", F.explode(offsets))
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in cells.columns])
    pairs = a.join(b, (F.col("b_ci") == F.col("a_ci") + F.col("o.di"))
                   & (F.col("b_cj") == F.col("a_cj") + F.col("o.dj")))
    di, dj = F.abs(F.col("o.di")), F.abs(F.col("o.dj"))
    near = F.greatest(di, dj) <= 1
    lat_gap = F.when(F.col("o.di") > 0, F.col("b_lat_lo") - F.col("a_lat_hi")).otherwise(
        F.col("a_lat_lo") - F.col("b_lat_hi"))
    lon_gap = F.when(F.col("o.dj") > 0, F.col("b_lon_lo") - F.col("a_lon_hi")).otherwise(
        F.col("a_lon_lo") - F.col("b_lon_hi"))
    along_lat = (di >= 2) & (dj <= 1) & (lat_gap < F.lit(distance))
    along_lon = (dj >= 2) & (di <= 1) & (lon_gap < F.lit(distance))
    linked = pairs.where(near | along_lat | along_lon).select(
        F.greatest("a_cell_rep", "b_cell_rep").alias("hi"), F.least("a_cell_rep", "b_cell_rep").alias("lo"))

    diagonal = pairs.where((di >= 2) & (dj >= 2)).select(
        F.col("a_ci").alias("ci"), F.col("a_cj").alias("cj"), F.col("b_ci").alias("bi"), F.col("b_cj").alias("bj"))
    left = binned.join(diagonal, ["ci", "cj"])
    right = binned.select(F.col("rep").alias("other"), F.col("latitude").alias("o_lat"),
                          F.col("longitude").alias("o_lon"), F.col("ci").alias("bi"), F.col("cj").alias("bj"))
    close = left.join(right, ["bi", "bj"]).where(
        (F.abs(F.col("latitude") - F.col("o_lat")) < F.lit(distance))
        & (F.abs(F.col("longitude") - F.col("o_lon")) < F.lit(distance)))
    direct = close.select(F.greatest("rep", "other").alias("hi"), F.least("rep", "other").alias("lo"))

    links = star.unionByName(linked).unionByName(direct).where(F.col("hi") != F.col("lo")).distinct()
    return members, links


def large_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself, its ``root`` in ``smallest``."""
    return links.join(smallest, F.col("lo") == F.col("node")).select("hi", F.col("root").alias("lo"))


def _merge_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one partition as a link from every node to the smallest that they lead to."""
    links = [batch[["hi", "lo"]].to_numpy(dtype=np.int64) for batch in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links), return_inverse=True)
    first, second = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[first], root[second])
        found = root.copy()
        np.minimum.at(found, root[first], least)
        np.minimum.at(found, root[second], least)
        found = found[found]
        if (found == root).all():
            break
        root = found
    linked = root != np.arange(len(nodes))
    yield pd.DataFrame({"hi": nodes[linked], "lo": nodes[root[linked]]})


def components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root) for every node with a link: root is the smallest node of its component.

    Each partition merges its own links before they are compared with the others',
    so few links take one round, and many shrink to one per node and partition.
    As a node's links to smaller ones meet in one partition, merging also does the
    small-star half of a round.
    """
    current = links.select(F.col("hi").cast("long"), F.col("lo").cast("long"))
    for _ in range(max_rounds):
        current = current.repartition("hi").mapInPandas(_merge_links, LINK_SCHEMA).checkpoint()
        ends = current.select(F.explode(F.array("hi", "lo")).alias("node"), F.col("lo").alias("root"))
        # Stored before the join, so that it can split the links of a node that has very many.
        roots = ends.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other")).checkpoint()
        if roots.where("root <> other").isEmpty():
            return roots.select("node", "root")
        current = large_star(current, roots).mapInPandas(_merge_links, LINK_SCHEMA)
    raise RuntimeError("connected components did not converge")


def site_box_clusters(sites: DataFrame, distance: float = LINK_DISTANCE) -> DataFrame:
    """(site_id, cluster_id, cluster_size) for every catalog site."""
    members, links = point_links(sites, distance)
    roots = components(links)
    labelled = sites.select("site_id").join(members, "site_id", "left").join(
        roots, F.col("rep") == F.col("node"), "left")
    cluster = F.coalesce(F.col("root"), F.col("rep"), F.col("site_id"))
    with_cluster = labelled.select("site_id", cluster.alias("cluster_id"))
    sizes = with_cluster.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return with_cluster.join(sizes, "cluster_id").select("site_id", "cluster_id", "cluster_size")
