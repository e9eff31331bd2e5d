"""Propose new benchmark-market centres from uncovered acquired addresses.

Addresses whose great-circle distance to every current market exceeds its
cutoff are clustered with Spark ML's distributed k-means.  Points are mapped
to 3-D unit vectors first, so clusters behave on the sphere (no seam at the
180th meridian, no shrinking longitude degrees); each centre is projected back
to latitude and longitude.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.functions.geo import haversine_miles
from catchwise.functions.markets import Market, point_assignment


def uncovered_points(acquired: DataFrame, markets: list[Market]) -> DataFrame:
    """Located acquisitions rows that no market's cutoff reaches."""
    located = acquired.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = point_assignment(markets, F.col("latitude"), F.col("longitude"))
    return located.where(a["market_id"].isNull()).select("customer_id", "latitude", "longitude")


def market_centres(points: DataFrame, k: int = 6, seed: int = 7, cover_miles: float = 100.0) -> DataFrame:
    """k-means centres of `points` with their size and spread.

    Columns: cluster_id, latitude, longitude, customers (rows assigned),
    distinct_customers, mean_miles and max_miles (distance of members to the
    centre), within_cover (members within `cover_miles`).  No points have no centres.
    """
    if points.isEmpty():
        return points.sparkSession.createDataFrame(
            [], "cluster_id int, latitude double, longitude double, customers bigint, distinct_customers bigint, "
                "mean_miles double, max_miles double, within_cover bigint")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    vec = points.select("customer_id", "latitude", "longitude",
                        (F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"),
                        F.sin(lat).alias("_z"))
    feats = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(feats)
    centres = []
    for i, c in enumerate(model.clusterCenters()):
        x, y, z = (float(v) for v in c)
        norm = math.sqrt(x * x + y * y + z * z) or 1.0
        centres.append((i, math.degrees(math.asin(z / norm)), math.degrees(math.atan2(y, x))))
    spark = points.sparkSession
    cdf = spark.createDataFrame(centres, "cluster_id int, c_lat double, c_lon double")
    assigned = model.transform(feats).select("customer_id", "latitude", "longitude", "cluster_id")
    d = haversine_miles("latitude", "longitude", "c_lat", "c_lon")
    return (assigned.join(F.broadcast(cdf), "cluster_id").withColumn("_d", d)
            .groupBy("cluster_id", "c_lat", "c_lon")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("customer_id").alias("distinct_customers"),
                 F.avg("_d").alias("mean_miles"), F.max("_d").alias("max_miles"),
                 F.count_if(F.col("_d") <= cover_miles).alias("within_cover"))
            .select("cluster_id", F.col("c_lat").alias("latitude"), F.col("c_lon").alias("longitude"),
                    "customers", "distinct_customers", "mean_miles", "max_miles", "within_cover"))
