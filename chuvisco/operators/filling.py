"""One hourly series per site, with missing hours taken from its neighbours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chuvisco.operators.audits import site_sources
from chuvisco.operators.clean import drop_null_time
from chuvisco.schemas import VARIABLES
from chuvisco.session import new_run_folder

REACH_DEG = 1.0
BLOCK = 64


def own_hours(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, medido_em, measures): what a site's loads say of each hour, wherever their grid point lay.

    A measure is that of the latest load with a value for it, the greatest if there are
    several.  Hours without any measure are left out.
    """
    hour = F.concat(F.substring("time", 1, 13), F.lit(":00")).cast("timestamp_ntz")
    measured = drop_null_time(bronze).where(F.coalesce(*VARIABLES).isNotNull())
    latest = [F.max(F.when(F.col(v).isNotNull(), F.struct("_loaded_at", v)))[v].alias(v) for v in VARIABLES]
    hours = measured.join(site_sources(sites), "_source").select("site_id", hour.alias("medido_em"), "_loaded_at", *VARIABLES)
    # Dealt by hour first, as finding the latest sorts the rows: each task then sorts a small share.
    return hours.repartition("site_id", "medido_em").groupBy("site_id", "medido_em").agg(*latest)


def neighbours(sites: DataFrame, reach: float = REACH_DEG) -> DataFrame:
    """(site_id, giver_id, distance_deg) of sites nearer than ``reach``; they meet in cells as wide as that."""
    def cell(column: str) -> Column:
        return F.floor(F.col(column) / reach)

    def around(column: str) -> Column:
        return F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: cell(column) + step))

    placed = sites.select("site_id", "latitude", "longitude").dropna()
    asking = placed.withColumns({"row": cell("latitude"), "column": cell("longitude")})
    giving = placed.select(F.col("site_id").alias("giver_id"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"), around("latitude").alias("row"), "longitude").select(
        "*", around("longitude").alias("column")).drop("longitude")
    distance = F.greatest(F.abs(F.col("latitude") - F.col("lat")), F.abs(F.col("longitude") - F.col("lon")))
    return asking.join(giving, ["row", "column"]).where("site_id <> giver_id").select(
        "site_id", "giver_id", distance.alias("distance_deg")).where(F.col("distance_deg") < reach)


def _hour_time(number: Column) -> Column:
    """The wall-clock time that lies ``number`` hours after 1970 began."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=number.cast("int"))


def _hour_number() -> Column:
    """Hours since 1970 of the wall-clock time ``medido_em``."""
    return F.datediff(F.col("medido_em").cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(
        "medido_em")


def _bits(first: Column, last: Column) -> Column:
    """A long whose bits from ``first`` to ``last`` are set."""
    return F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseOR(_bit(i)))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def held_blocks(own: DataFrame) -> DataFrame:
    """(site_id, block, held): which hours of each block of 64 a site holds, a bit for each."""
    return own.select("site_id", _hour_number().alias("n")).groupBy("site_id", F.floor(F.col("n") / BLOCK).alias("block")).agg(
        F.bit_or(_bit(F.pmod("n", F.lit(BLOCK)))).alias("held"))


def missing_blocks(held: DataFrame) -> DataFrame:
    """(site_id, block, missing): the hours from a site's first to its last that it lacks."""
    places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: F.col("held").bitwiseAND(_bit(i)) != 0)
    ends = held.withColumn("places", places).groupBy("site_id").agg(
        F.min(F.col("block") * BLOCK + F.array_min("places")).alias("first"),
        F.max(F.col("block") * BLOCK + F.array_max("places")).alias("last"))
    start = F.col("block") * BLOCK
    spans = ends.select("*", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias(
        "block")).select("site_id", "block", _bits(F.greatest(F.col("first") - start, F.lit(0)), F.least(
            F.col("last") - start, F.lit(BLOCK - 1))).alias("span"))
    missing = F.col("span").bitwiseAND(F.bitwise_not(F.coalesce("held", F.lit(0).cast("long"))))
    return spans.join(held, ["site_id", "block"], "left").select("site_id", "block", missing.alias("missing")).where(
        "missing <> 0")


def givers(held: DataFrame, sites: DataFrame, folder: str) -> DataFrame:
    """(site_id, medido_em, giver_id) of every missing hour; the giver is null if no site in reach holds the hour.

    Sites ask their nearest neighbour first, then the next two, four and so on, and only for
    hours still missing, so a dense catalog does not multiply the work.  What each round
    found is stored under ``folder``.
    """
    spark = held.sparkSession
    order = Window.partitionBy("site_id").orderBy("distance_deg", "giver_id")
    neighbours(sites).withColumn("rank", F.row_number().over(order)).write.parquet(f"{folder}/neighbours")
    near = spark.read.parquet(f"{folder}/neighbours")
    furthest = near.agg(F.max("rank")).first()[0] or 0
    given = held.select(F.col("site_id").alias("giver_id"), "block", F.col("held").alias("given"))
    missing = missing_blocks(held)
    rounds, asked = [], 0
    while True:
        upto = 2 * asked + 1
        offers = missing.join(near.where(F.col("rank").between(asked + 1, upto)), "site_id").join(
            given, ["giver_id", "block"]).where(F.col("missing").bitwiseAND(F.col("given")) != 0)
        met = offers.groupBy("site_id", "block").agg(
            F.array_sort(F.collect_list(F.struct("rank", "giver_id", "given"))).alias("offers"),
            F.bit_or("given").alias("any"))
        left = F.col("missing").bitwiseAND(F.bitwise_not(F.coalesce("any", F.lit(0).cast("long"))))
        missing.join(met, ["site_id", "block"], "left").select("site_id", "block", "missing", "offers", left.alias(
            "left")).write.parquet(f"{folder}/round-{len(rounds)}")
        rounds.append(spark.read.parquet(f"{folder}/round-{len(rounds)}"))
        missing, asked = rounds[-1].where("left <> 0").select("site_id", "block", F.col("left").alias("missing")), upto
        if asked >= furthest or missing.isEmpty():
            break

    def hours(blocks: DataFrame, bits: Column, giver: Callable[[Column], Column]) -> DataFrame:
        places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: bits.bitwiseAND(_bit(i)) != 0)
        return blocks.select("site_id", "block", F.inline(F.transform(places, lambda i: F.struct(
            i.alias("i"), giver(i).alias("giver_id"))))).select(
                "site_id", _hour_time(F.col("block") * BLOCK + F.col("i")).alias("medido_em"), "giver_id")

    def nearest(place: Column) -> Column:
        return F.get(F.filter("offers", lambda o: o["given"].bitwiseAND(_bit(place)) != 0), F.lit(0))["giver_id"]

    found = hours(missing, F.col("missing"), lambda place: F.lit(None).cast("long"))
    for blocks in rounds:
        found = found.unionByName(hours(blocks, F.col("missing").bitwiseAND(F.bitwise_not("left")), nearest))
    return found


def fill_hours(own: DataFrame, sites: DataFrame) -> DataFrame:
    """Every hour from a site's first to its last, with ``source_site_id`` telling whose measures it has.

    An hour that the site lacks has those of the nearest site that holds it, the
    smallest id among equally near ones, or nulls if none does.  Givers are looked for
    among blocks of hours; measures are fetched from the one giver of each hour.
    """
    folder = new_run_folder(own.sparkSession, "fill_hours")
    own.write.parquet(f"{folder}/own")
    own = own.sparkSession.read.parquet(f"{folder}/own")
    held_blocks(own).write.parquet(f"{folder}/held")
    lacking = givers(own.sparkSession.read.parquet(f"{folder}/held"), sites, folder)
    filled = lacking.join(own.withColumnRenamed("site_id", "giver_id"), ["giver_id", "medido_em"], "left").select(
        "site_id", "medido_em", *VARIABLES, F.col("giver_id").alias("source_site_id"))
    return own.select("site_id", "medido_em", *VARIABLES, F.col("site_id").alias("source_site_id")).unionByName(filled)
