"""Trips: a vehicle's records without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import timetext
from fleetlake.functions.keys import vehicle_prefix
from fleetlake.functions.numbers import number

EARTH_RADIUS_KM = 6371
STRETCH_S = 3600


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance of two positions (structs ``lat, lon`` in degrees) on a sphere; null if one is missing."""
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    half_lat, half_lon = (lat2 - lat1) / 2, F.radians(b["lon"] - a["lon"]) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def vehicle_trips(wide: DataFrame, pause_s: int = 1800) -> DataFrame:
    """``prefix, started_at, ended_at, records, distance_km, top_speed`` of every trip.

    Rows more than ``pause_s`` seconds apart belong to different trips. Rows
    without a vehicle prefix or a well-formed createAt take no part.

    Each vehicle's rows are first cut inside single hours, which spreads a
    vehicle with many rows over many tasks. Only the first and last piece of an
    hour can go on in another one, so only those are joined across hours.
    """
    info = F.col("collect_info")
    lat, lon = number(info["lat"]), number(info["lon"])
    position = F.when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.struct(lat.alias("lat"), lon.alias("lon")))
    rows = wide.select(vehicle_prefix(F.col("rowkey")).alias("prefix"), timetext.epoch_seconds(F.col("base_info")["createAt"]).alias("at"),
                       "rowkey", position.alias("position"), number(info["speed"]).alias("speed"))
    rows = (rows.where("prefix IS NOT NULL AND at IS NOT NULL")
            .withColumn("stretch", F.floor(F.col("at") / STRETCH_S)))

    # Pieces inside an hour.
    hour = Window.partitionBy("prefix", "stretch").orderBy("at", "rowkey")
    before = F.lag("at").over(hour)
    rows = rows.withColumn("begins", F.coalesce((F.col("at") - before > pause_s).cast("int"), F.lit(0)))
    rows = rows.withColumn("piece", F.sum("begins").over(hour))
    piece = Window.partitionBy("prefix", "stretch", "piece").orderBy("at", "rowkey").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("step", great_circle_km(F.last("position", ignorenulls=True).over(piece), F.col("position")))
    order = F.when(F.col("position").isNotNull(), F.struct("at", "rowkey"))
    pieces = rows.groupBy("prefix", "stretch", "piece").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("records"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("km"), F.max("speed").alias("speed"),
        F.min_by("position", order).alias("entry"), F.max_by("position", order).alias("exit"))
    inner = Window.partitionBy("prefix", "stretch")
    pieces = pieces.withColumn("edge", (F.col("piece") == 0) | (F.col("piece") == F.max("piece").over(inner)))

    # Pieces that go on in the next hour: one or two for each vehicle and hour.
    vehicle = Window.partitionBy("prefix").orderBy("start")
    edges = pieces.where("edge").withColumn(
        "trip", F.sum(F.coalesce((F.col("start") - F.lag("end").over(vehicle) > pause_s).cast("int"), F.lit(0))).over(vehicle))
    trip = Window.partitionBy("prefix", "trip").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("gap", F.coalesce(great_circle_km(F.last("exit", ignorenulls=True).over(trip), F.col("entry")), F.lit(0.0)))
    joined = edges.groupBy("prefix", "trip").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("records").alias("records"),
        F.sum(F.col("km") + F.col("gap")).alias("km"), F.max("speed").alias("speed"))
    whole = pieces.where("NOT edge").select("prefix", "start", "end", "records", "km", "speed")
    return joined.drop("trip").unionByName(whole).select(
        "prefix", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"),
        "records", F.col("km").alias("distance_km"), F.col("speed").alias("top_speed"))
