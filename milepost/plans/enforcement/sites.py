"""Radar site selection by greedy maximum coverage of speeding vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.arguments import require_integer
from milepost.functions.predicates import faster_than, is_eastbound
from milepost.road import LAST_SEGMENT
from milepost.sources.scratch import ScratchTable
from milepost.sources.tables import read_complete_reports

SITE_SCHEMA = "pick INT, xway BIGINT, start_segment INT, n_caught BIGINT, n_new BIGINT, n_covered BIGINT"


def choose_sites(
    reports: DataFrame, n_sites: int = 10, speed_limit: int = 60, n_segments: int = 3
) -> DataFrame:
    """Greedily select eastbound sections, each adding the most speeding vehicles not yet covered.

    Ties are broken by lowest expressway, then segment. Selection stops once no site adds a vehicle.
    The reports are pre-aggregated once into vehicle counts per set of covering sites, so each
    iteration scans only those counts.
    """
    require_integer("n_sites", n_sites, minimum=0)
    require_integer("n_segments", n_segments, minimum=1)
    hits = reports.filter(is_eastbound() & faster_than(speed_limit))
    start_segments = F.sequence(F.col("seg") - (n_segments - 1), "seg")
    site = F.struct(F.col("xway").cast("long").alias("xway"), "start_segment")
    site_set_counts = (
        hits.filter(F.col("seg").between(0, LAST_SEGMENT))
        .withColumn("start_segment", F.explode(start_segments))
        .filter(F.col("start_segment").between(0, LAST_SEGMENT + 1 - n_segments))
        .groupBy("vid")
        .agg(F.sort_array(F.collect_set(site)).alias("sites"))
        .groupBy("sites")
        .count()
    )
    selected_sites = []
    n_covered = 0
    is_covered = F.lit(False)
    with ScratchTable(site_set_counts, "habits") as materialized_counts:
        for rank in range(1, n_sites + 1):
            uncovered_count = (
                F.when(is_covered, 0).otherwise(F.col("count")).alias("fresh")
            )
            best_site = (
                materialized_counts.select("count", uncovered_count, "sites")
                .select("count", "fresh", F.inline("sites"))
                .groupBy("xway", "start_segment")
                .agg(F.sum("count").alias("n_caught"), F.sum("fresh").alias("n_new"))
                .orderBy(F.desc("n_new"), "xway", "start_segment")
                .first()
            )
            if best_site is None or not best_site.n_new:
                break
            n_covered += best_site.n_new
            selected_sites.append((rank, *best_site, n_covered))
            site_key = F.struct(F.lit(best_site.xway), F.lit(best_site.start_segment))
            site_type = materialized_counts.schema["sites"].dataType.elementType
            is_covered |= F.array_contains("sites", site_key.cast(site_type))
    return reports.sparkSession.createDataFrame(selected_sites, SITE_SCHEMA)


def choose_radar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten radar sites, each adding the most speeding vehicles not yet covered."""
    return choose_sites(read_complete_reports(spark, data_dir))
