"""Data quality checks: rejected input rows, key violations and consistency between tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from waymesh.functions.frames import union_all
from waymesh.functions.geodesy import unlocated
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.sieve import sparse_join
from waymesh.operators.skew import hot_keys, salted_join
from waymesh.operators.topology import geom_as_text
from waymesh.operators.ways import validate_rows, way_links, with_lower_uuid
from waymesh.sources.scratch import Stage, stage
from waymesh.sources.topology_tables import Topology

REJECT_COLUMNS = ["source", "osm_id", "arc_uuid", "geom", "tags", "reason", "copies"]
_VERDICTS = {"accepted": "NULL", "refused": "NOT NULL"}


def rejected_ways(
    ways: DataFrame, validated_ways: DataFrame, source: str = "way", keep: Stage = stage
) -> DataFrame:
    """Return the distinct raw rows of invalid ways in full, with their rejection `reason` and number of `copies`.

    The invalid ids are staged so that their rows can be selected without shuffling the raw table.
    """
    reasons = keep(
        validated_ways.where("fault IS NOT NULL").selectExpr(
            "way_id AS osm_id", "fault AS reason"
        )
    )
    null_id_ways = ways.where("osm_id IS NULL").withColumn("reason", lit("no_id"))
    rejected = sparse_join(ways, reasons, "osm_id").unionByName(null_id_ways)
    grouped = rejected.groupBy(
        "osm_id", "arc_uuid", geom_as_text(ways), "tags", "reason"
    )
    return (
        grouped.agg(count("*").alias("copies"))
        .withColumn("source", lit(source))
        .select(*REJECT_COLUMNS)
    )


def rejected_points(validated_points: DataFrame) -> DataFrame:
    """Return the distinct point rows that have no key, with their rejection `reason` and number of `copies`."""
    rejected = validated_points.where("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )
    counts = rejected.groupBy(geom_as_text(validated_points), "tags", "reason").agg(
        count("*").alias("copies")
    )
    return counts.selectExpr(
        "'point' AS source", "bigint(NULL) AS osm_id", "string(NULL) AS arc_uuid", "*"
    )


def rejected_records(malformed_records: DataFrame, source: str) -> DataFrame:
    """Return each distinct malformed `record` in a dump, with its `problem`, `field` and first `file` and `line`."""
    first_seen = F.min(struct("file", "line")).alias("first")
    counts = malformed_records.groupBy("record", "problem", "field").agg(
        count("*").alias("copies"), first_seen
    )
    labels = lit(source).alias("source"), lit("unreadable").alias("reason")
    return counts.select(*labels, "copies", "record", "problem", "field", "first.*")


def intake_counts(validated_sources: dict[str, DataFrame]) -> DataFrame:
    """Count `accepted` and `refused` input rows per `source` by summing each validated table's `copies`."""
    counts = [
        expr(f"coalesce(sum(if(fault IS {null_check}, copies, 0)), 0) AS {name}")
        for name, null_check in _VERDICTS.items()
    ]
    return union_all(
        *(
            df.agg(lit(source).alias("source"), *counts)
            for source, df in validated_sources.items()
        )
    )


def _count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _as_violations(df: DataFrame, rule: str, *keys: str) -> DataFrame:
    keys_sql = ", ".join(f"string({column})" for column in keys)
    return df.selectExpr(
        f"'{rule}' AS rule", f"concat_ws('/', {keys_sql}) AS offender", "n"
    )


def raw_key_violations(ways: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Find violations that would break the topology's keys or UUID join if raw ways were loaded without validation."""
    duplicate_ids = stage(_count_by_key(ways, "osm_id").where("n > 1"))
    way_uuids = (
        with_lower_uuid(ways.where("arc_uuid IS NOT NULL"))
        .select("arc_uuid", "osm_id")
        .distinct()
    )

    # Only rows with a duplicate id can produce duplicate links, so decode only those.
    candidates = salted_join(
        ways, duplicate_ids.select("osm_id"), "osm_id", how="left_semi"
    )
    candidates = _count_by_key(candidates, *ways.columns).withColumnsRenamed(
        {"osm_id": "way_id", "n": "copies"}
    )
    links = way_links(validate_rows(candidates, grid), grid, keep=("copies",))
    link_key = ("way_id", "node_id", "position")
    return union_all(
        _as_violations(duplicate_ids, "repeated_way_id", "osm_id"),
        _as_violations(
            _count_by_key(ways.where("arc_uuid IS NULL"), "osm_id"),
            "null_uuid",
            "osm_id",
        ),
        _as_violations(
            _count_by_key(way_uuids, "arc_uuid").where("n > 1"),
            "shared_uuid",
            "arc_uuid",
        ),
        _as_violations(
            links.groupBy(*link_key).agg(F.sum("copies").alias("n")).where("n > 1"),
            "repeated_link",
            *link_key,
        ),
    )


def topology_key_violations(topology: Topology) -> DataFrame:
    """Find way ids, node ids and (way, node, position) keys that are duplicated or contain a null."""

    def check_primary_key(df: DataFrame, rule: str, *keys: str) -> DataFrame:
        violation_sql = " OR ".join(
            ["n > 1", *(f"{column} IS NULL" for column in keys)]
        )
        return _as_violations(
            _count_by_key(df, *keys).where(violation_sql), rule, *keys
        )

    return union_all(
        check_primary_key(topology.ways, "way_key", "way_id"),
        check_primary_key(topology.nodes, "node_key", "node_id"),
        check_primary_key(topology.links, "link_key", "way_id", "node_id", "position"),
    )


def require_unique_keys(topology: Topology) -> None:
    if examples := topology_key_violations(topology).take(5):
        raise ValueError(
            f"the topology's keys are not unique and filled, for example: {examples}"
        )


def audit(topology: Topology) -> DataFrame:
    """Return one row per integrity violation in the way, node and link tables, with its `rule` and affected ids."""
    nodes = topology.nodes
    ways = topology.ways.select("way_id")
    node_ids = nodes.select("node_id")
    links = topology.links.select("way_id", "node_id", "position")
    hot_nodes = hot_keys(links, "node_id")
    ways_with_refs = (
        salted_join(links, node_ids, "node_id", hot_nodes, "left_semi")
        .select("way_id")
        .distinct()
    )
    position_counts = _count_by_key(links, "way_id", "position")
    gap_checks = position_counts.groupBy("way_id").agg(
        expr("min(position) = 1 AND max(position) = count(*) AS gapless")
    )
    violations = {
        "unlocated_node": nodes.where(unlocated()).select("node_id"),
        "unused_node": node_ids.join(
            links.select("node_id").distinct(), "node_id", "left_anti"
        ),
        "way_without_refs": ways.join(ways_with_refs, "way_id", "left_anti"),
        "position_gap": gap_checks.where("NOT gapless").select("way_id"),
        "tied_position": position_counts.where("n > 1").drop("n"),
        "missing_node": salted_join(links, node_ids, "node_id", hot_nodes, "left_anti"),
        "missing_way": salted_join(links, ways, "way_id", how="left_anti"),
    }
    labelled = (df.withColumn("rule", lit(rule)) for rule, df in violations.items())
    return union_all(*labelled).select("rule", "way_id", "node_id", "position")
