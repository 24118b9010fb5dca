"""Classify and cluster vehicles by driving behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.aggregates import report_count
from milepost.functions.labels import normalize_label
from milepost.functions.predicates import in_travel_lane
from milepost.models.fitting import feature_vector, fit_classifier
from milepost.road import FIRST_TRAVEL_LANE, TOP_SPEED
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_complete_reports, read_table

HEAVY_CLASSES = ("truck", "bus")
LIGHT_CLASSES = ("car", "van", "motorcycle")
STYLE_FEATURES = ("mean_speed", "speed_spread", "mean_lane")

# Speeds below this threshold reflect congestion rather than the vehicle.
_FREE_FLOW_SPEED = 40


def driving_profiles(reports: DataFrame) -> DataFrame:
    """Aggregate travel-lane reports into one row of speed and lane statistics per vehicle."""
    free_flow_speed = F.when(
        F.col("speed").between(_FREE_FLOW_SPEED, TOP_SPEED), F.col("speed")
    )
    return (
        reports.filter(in_travel_lane())
        .groupBy("vid")
        .agg(
            report_count(),
            F.avg("speed").alias("mean_speed"),
            F.stddev_pop("speed").alias("speed_spread"),
            F.avg("lane").alias("mean_lane"),
            F.avg((F.col("lane") == FIRST_TRAVEL_LANE).cast("int")).alias(
                "passing_share"
            ),
            F.avg(free_flow_speed).alias("cruising_speed"),
            F.max(free_flow_speed).alias("top_speed"),
        )
    )


def score_heavy_vehicles(
    reports: DataFrame, vehicles: DataFrame, *, test_one_in: int = 5
) -> DataFrame:
    """Return the truck-or-bus probability, `score`, for each vehicle seen in a travel lane.

    `heavy` is the label from the registry, or null if unknown. `split` indicates whether the label
    was used for training (`train`), held out for evaluation (`test`) or missing (`unlabelled`).
    """
    vehicle_class = normalize_label("vehicle_class")
    is_known = vehicle_class.isin(*HEAVY_CLASSES, *LIGHT_CLASSES)
    is_heavy = F.when(is_known, vehicle_class.isin(*HEAVY_CLASSES)).alias("heavy")
    split = (
        F.when(F.col("heavy").isNull(), "unlabelled")
        .when(F.col("vid") % test_one_in == 0, "test")
        .otherwise("train")
    )
    labelled = driving_profiles(reports).join(
        vehicles.select("vid", is_heavy), "vid", "left"
    )
    labelled = materialize(labelled.withColumn("split", split), "labelled-vehicles")

    # Lane choice is a weak signal for vehicles with few reports.
    confidence = F.col("n_reports") / (F.col("n_reports") + 10)
    lane_features = [F.col("mean_lane"), F.col("passing_share")]
    features = [
        *lane_features,
        *(feature * confidence for feature in lane_features),
        confidence,
        F.col("cruising_speed").isNull().cast("int"),
        F.coalesce("cruising_speed", F.lit(_FREE_FLOW_SPEED)),
        F.coalesce("top_speed", F.lit(_FREE_FLOW_SPEED)),
    ]
    score = fit_classifier(
        labelled.filter(F.col("split") == "train"), features, F.col("heavy")
    )
    return labelled.select("vid", "heavy", "split", score.alias("score"))


def find_driving_styles(
    reports: DataFrame, *, n_styles: int = 4, min_reports: int = 10, seed: int = 1
) -> DataFrame:
    """Assign a `style` to each vehicle with enough reports, using k-means on standardised profiles.

    Clusters are numbered from slowest to fastest, so the labels are comparable across runs.
    """
    profiles = driving_profiles(reports).filter(F.col("n_reports") >= min_reports)
    profiles = materialize(profiles.select("vid", *STYLE_FEATURES), "profiles")
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("style", F.lit(0))
    points = profiles.select("*", feature_vector(features))
    model = KMeans(
        k=n_styles, seed=seed, maxIter=50, tol=0.01, predictionCol="style"
    ).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        model.transform(points)
        .withColumn("style", F.get(ranks, "style"))
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    moments = profiles.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in STYLE_FEATURES)
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(STYLE_FEATURES, moments)
        if stddev is not None and stddev > 1e-9
    ]


def classify_heavy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify trucks and buses from their driving behaviour, to fill gaps in the registry."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return score_heavy_vehicles(read_complete_reports(spark, data_dir), vehicles)


def cluster_driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles for targeted enforcement.

    Styles are based on speed, speed variability and lane choice.
    """
    return find_driving_styles(read_complete_reports(spark, data_dir))
