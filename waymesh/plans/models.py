"""Machine learning jobs that run on the stored topology."""

import logging

from pyspark.sql import DataFrame, SparkSession

from waymesh.functions.geodesy import has_valid_coordinates
from waymesh.learning import regions, road_class, speed
from waymesh.learning.anomalies import compute_anomaly_scores
from waymesh.operators.network import Network
from waymesh.sources.dataset import (
    STORED_NAMES,
    output_store,
    read_table,
    stored_topology,
)

log = logging.getLogger(__name__)


def predict_highway_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each way's road class. Save `highway_model` and write its holdout accuracy to `highway_report`."""
    store = output_store(spark, output_dir)
    predictions = road_class.predict_classes(
        Network(stored_topology(spark, data_dir)), f"{store.folder}/highway_model"
    )
    log.info(
        "road classes: %s",
        store.replace(
            "highway_report", road_class.evaluate_accuracy(predictions)
        ).first(),
    )
    return predictions


def impute_maxspeed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each way's speed limit. Save `maxspeed_model` and write its holdout error to `maxspeed_report`."""
    store = output_store(spark, output_dir)
    predictions = speed.estimate_speeds(
        read_table(spark, data_dir, STORED_NAMES.ways), f"{store.folder}/maxspeed_model"
    )
    log.info(
        "speed limits: %s",
        store.replace("maxspeed_report", speed.evaluate_mae(predictions)).first(),
    )
    return predictions


def cluster_service_regions(
    spark: SparkSession, data_dir: str, boxes_per_side: int = 4
) -> DataFrame:
    """Cluster nodes with valid coordinates into at most `boxes_per_side ** 2` compact regions."""
    nodes = (
        read_table(spark, data_dir, STORED_NAMES.nodes)
        .where(has_valid_coordinates())
        .drop("tags")
    )
    return regions.assign(nodes, regions.fit_centroids(nodes, boxes_per_side))


def way_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each way's shape, connectivity and tags are for its class, to prioritise manual review."""
    return compute_anomaly_scores(Network(stored_topology(spark, data_dir)))
