"""Cluster stations by weekly traffic profile to distinguish commuter from leisure stations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.plans.models.seasonality import get_positive_traffic_days
from stepfree.plans.terms import DAY, STATION
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

DAYS_PER_WEEK = 7
SATURDAY = 5


def cluster_station_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    clusters: int = 4,
    seed: int = 0
) -> DataFrame:
    """Cluster stations by weekly traffic profile, to help schedule works on low-traffic days."""
    return cluster_profiles(
        build_weekly_profiles(
            get_positive_traffic_days(Tables(spark, data_dir).validations, year)
        ),
        clusters,
        seed,
    )


def build_weekly_profiles(daily_traffic: DataFrame) -> DataFrame:
    """Build a ``profile`` of normalized weekday medians, Monday first, for stations observed on all seven days."""
    weekday_medians = daily_traffic.groupBy(
        STATION, F.weekday(DAY).alias("weekday")
    ).agg(F.median("traffic").alias("median"))
    medians = [
        F.max(F.when(F.col("weekday") == weekday, F.col("median")))
        for weekday in range(DAYS_PER_WEEK)
    ]
    station_medians = weekday_medians.groupBy(STATION).agg(
        F.array(*medians).alias("medians"), sum(medians).alias("week")
    )
    shares = F.transform("medians", lambda median: median / F.col("week"))
    return station_medians.dropna(subset="week").select(
        STATION, shares.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster_no``, numbered from 1 in ascending order of weekend traffic share."""
    # K-means initialization depends on row order, so sort first for reproducible results.
    profiles = materialize(profiles.orderBy(STATION))
    clusters = profiles.select("profile").distinct().limit(clusters).count()
    if clusters < 2:
        return profiles.withColumn("cluster_no", F.lit(1).cast("bigint"))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(
        predictionCol="centre", k=clusters, seed=seed, maxIter=100, tol=1e-6
    ).fit(vectors)
    weekend_shares = [centroid[SATURDAY:].sum() for centroid in model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(weekend_shares)), key=weekend_shares.__getitem__
    )
    cluster_no = F.array_position(F.lit(sorted_cluster_ids), F.col("centre"))
    return model.transform(vectors).select(
        STATION, "profile", cluster_no.alias("cluster_no")
    )
