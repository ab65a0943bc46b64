"""Naming grid points after the catalog site whose box contains them.

A point takes the label of the catalog site with the smallest ``site_id`` whose
latitude and longitude both differ from the point's by strictly less than the
half-width (0.05 degrees), judged on the raw doubles.  Instead of comparing every
point with every site, sites are copied into the 3 x 3 grid cells around their
own cell (cells are twice the half-width wide), so a point meets only the sites
of its own cell: an equi-join on the cell, then the exact box test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chuvisco.schemas import UNKNOWN_SITE

HALF_WIDTH = 0.05


def _cell(coordinate: Column, size: float) -> Column:
    return F.floor(coordinate / F.lit(size)).cast("long")


def site_cells(sites: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """Catalog sites replicated into the grid cells their box can reach."""
    size = 2 * half_width
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (
        sites.select("site_id", "label", F.col("latitude").alias("site_lat"),
                     F.col("longitude").alias("site_lon"))
        .where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull())
        .withColumn("d_lat", F.explode(offsets))
        .withColumn("d_lon", F.explode(offsets))
        .select("site_id", "label", "site_lat", "site_lon",
                (_cell(F.col("site_lat"), size) + F.col("d_lat")).alias("cell_lat"),
                (_cell(F.col("site_lon"), size) + F.col("d_lon")).alias("cell_lon"))
    )


def cell_candidates(sites: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """One row per grid cell with the distinct catalog points whose box can reach it.

    Sites at identical coordinates are reduced to the smallest ``site_id`` first;
    a cell then lists distinct points only, so its list is bounded by the area of
    the 3 x 3 cells it covers, not by how many sites share a point.
    """
    points = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        "latitude", "longitude").agg(F.min_by(F.struct("site_id", "label"), "site_id").alias("s"))
    cells = site_cells(points.select("s.site_id", "s.label", "latitude", "longitude"), half_width)
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.collect_list(F.struct("site_id", "label", "site_lat", "site_lon")).alias("candidates"))


def with_site_label(rows: DataFrame, sites: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """``rows`` with a ``nome_localidade`` column, through a lookup of their grid cell.

    Needs no view of other rows, so it serves batches and streams alike.  Each row
    keeps the candidate with the smallest ``site_id`` whose box holds it.  The
    lookup grows with the catalog only; Spark broadcasts it while it is small.
    """
    size = 2 * half_width
    cells = cell_candidates(sites, half_width)
    keyed = rows.withColumn("_cell_lat", _cell(F.col("latitude"), size)).withColumn(
        "_cell_lon", _cell(F.col("longitude"), size))
    joined = keyed.join(cells, (keyed._cell_lat == cells.cell_lat) & (keyed._cell_lon == cells.cell_lon), "left")
    inside = F.filter(F.col("candidates"), lambda c: (F.abs(F.col("latitude") - c.site_lat) < half_width)
                      & (F.abs(F.col("longitude") - c.site_lon) < half_width))
    best = F.array_min(F.transform(inside, lambda c: F.struct(c.site_id.alias("site_id"), c.label.alias("label"))))
    return joined.withColumn("nome_localidade", F.coalesce(best.label, F.lit(UNKNOWN_SITE))).drop(
        "_cell_lat", "_cell_lon", "cell_lat", "cell_lon", "candidates")


def label_points(points: DataFrame, sites: DataFrame, half_width: float = HALF_WIDTH) -> DataFrame:
    """One row per distinct (latitude, longitude) of ``points`` with its label."""
    distinct = points.select("latitude", "longitude").distinct()
    return with_site_label(distinct, sites, half_width).select("latitude", "longitude", "nome_localidade")
