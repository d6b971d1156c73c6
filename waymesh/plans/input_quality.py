"""Data quality jobs that check raw ways and points before conversion."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waymesh.config import Config
from waymesh.functions.frames import union_all
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators import matching, preflight, snapping, validation
from waymesh.operators.points import explain_matches, validate_points, valid_points
from waymesh.operators.strokes import find_crossings
from waymesh.operators.ways import validate_ways, links_from_raw_ways
from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.dataset import output_store, read_table
from waymesh.sources.dumps import DumpFormat, read_dump
from waymesh.sources.scratch import releasing_scratch, stage_concurrently
from waymesh.sources.stores import FolderStore, TableStore

log = logging.getLogger(__name__)

# Grid with cells of about one metre, for ways that store their layer in the `level` tag.
LEVELS_CONFIG = Config(
    "input_ways", grid=Grid(resolution=5, prime=1_000_003, layer_key="level")
)


def _ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "input_ways")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "input_points")


@releasing_scratch()
def rejected_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write rejected rows in full to `quarantine` and row counts to `intake_counts`. Return the rejected rows."""
    ways = _ways(spark, data_dir)
    points = _read_points(spark, data_dir)
    store = output_store(spark, output_dir)
    validated_ways = validate_ways(ways, grid).select("way_id", "copies", "fault")
    validated_ways, points = stage_concurrently(
        validated_ways, validate_points(points, grid)
    )
    rejected = union_all(
        validation.rejected_ways(ways, validated_ways),
        validation.rejected_points(points),
    )
    counts = validation.intake_counts(
        {"way": validated_ways, "point": points.withColumn("copies", lit(1))}
    )
    quarantine, counts = run_concurrently(
        spark,
        lambda: store.replace("quarantine", rejected),
        lambda: store.replace("intake_counts", counts).collect(),
    )
    for source, accepted_count, rejected_count in counts:
        log.info(
            "%s rows: %d accepted, %d refused", source, accepted_count, rejected_count
        )
    return quarantine.drop("arc_uuid")


def preflight_ways(
    spark: SparkSession, data_dir: str, config: Config | str = LEVELS_CONFIG
) -> DataFrame:
    """Report, per way, what a conversion with `config` would reject, merge incorrectly or leave disconnected."""
    config = Config.from_json(config) if isinstance(config, str) else config
    return preflight.findings(
        FolderStore(spark, data_dir).read(config.ways_table, schemas.WAYS), config.grid
    )


def key_violations(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find duplicate ids, duplicate links, and null or non-unique UUIDs in the raw ways."""
    return validation.raw_key_violations(_ways(spark, data_dir), grid)


def way_shared_nodes(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Report each way's nodes and how many of them it shares with another way."""
    return snapping.shared_nodes(validate_ways(_ways(spark, data_dir), grid), grid)


def node_id_collisions(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find node id collisions that merge distinct locations or layers."""
    return snapping.id_collisions(links_from_raw_ways(_ways(spark, data_dir), grid))


def resolution_sweep(
    spark: SparkSession,
    data_dir: str,
    resolutions: tuple[int, ...] = (3, 4, 5, 6),
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Compare candidate grid resolutions by what they connect and collapse."""
    grids = [replace(grid, resolution=resolution) for resolution in resolutions]
    return snapping.compare_resolutions(
        _ways(spark, data_dir), _read_points(spark, data_dir), grids
    )


def prime_sweep(
    spark: SparkSession,
    data_dir: str,
    primes: tuple[int, ...] = (1000003, 8005121, 10000019, 180000017),
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Compare candidate id multipliers by the collisions and overflows they cause."""
    return snapping.compare_primes(
        _ways(spark, data_dir), [replace(grid, prime=prime) for prime in primes]
    )


def snap_displacement(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Measure how far grid snapping moves each way's vertices."""
    return snapping.displacement(links_from_raw_ways(_ways(spark, data_dir), grid))


def layer_separations(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find locations where coincident ways are separated by layer, such as a bridge over a junction."""
    return snapping.separated_cells(links_from_raw_ways(_ways(spark, data_dir), grid))


def layer_end_gaps(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find way endpoints that touch another way but remain disconnected because their layers differ."""
    return snapping.find_layer_end_gaps(
        validate_ways(_ways(spark, data_dir), grid), grid
    )


def approx_nodes_per_tile(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Estimate how many nodes a conversion will produce, per map tile and in total."""
    return snapping.estimate_nodes_per_tile(
        links_from_raw_ways(_ways(spark, data_dir), grid)
    )


def approx_hot_nodes(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Estimate which node ids are hot keys, accounting for at least 0.1% of all vertices."""
    return snapping.estimate_hot_nodes(
        links_from_raw_ways(_ways(spark, data_dir), grid)
    )


def point_match_report(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Report whether each point's tags are applied to a node, with the reason if they are not."""
    return explain_matches(
        _read_points(spark, data_dir),
        links_from_raw_ways(_ways(spark, data_dir), grid),
        grid,
    )


def nearest_node_for_points(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 25.0,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Find the nearest node for each point whose tags would be dropped."""
    points = valid_points(_read_points(spark, data_dir), grid)
    return matching.find_nearest_nodes(
        points, links_from_raw_ways(_ways(spark, data_dir), grid), radius_m
    )


def locate_points_on_ways(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 25.0,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Find the nearest way segment for each point, including locations between vertices."""
    points = valid_points(_read_points(spark, data_dir), grid)
    return matching.locate_on_ways(
        points, validate_ways(_ways(spark, data_dir), grid), radius_m
    )


def unnoded_crossings(
    spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Find ways on the same layer that cross without a shared vertex and therefore remain disconnected."""
    return find_crossings(validate_ways(_ways(spark, data_dir), grid), grid)


def match_ways_between_sources(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 5.0,
    min_ratio: float = 0.9,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Match each way from the second source to the known way that represents the same feature."""
    incoming, known = (
        validate_ways(read_table(spark, data_dir, name), grid)
        for name in ("binary_ways", "input_ways")
    )
    matches = matching.match_redrawn_ways(incoming, known, radius_m, min_ratio)
    return matches.withColumnsRenamed({"way_id": "binary_id", "known_id": "input_id"})


def dump_report(spark: SparkSession, path: str, dump_format: DumpFormat) -> DataFrame:
    """What a dump of ways holds, before it is converted: each row, and each `record` that cannot be read as one."""
    parsed, malformed = read_dump(spark, path, dump_format, schemas.WAYS)
    return union_all(parsed, malformed.select("record"))


def dump_damage(store: TableStore, config: Config) -> DataFrame:
    """List the malformed records in a conversion's way and point dumps by `source` and line, so they can be fixed."""
    with store.snapshot() as snapshot:
        scan_jobs = (
            partial(snapshot.scan, *table)
            for table in zip(config.inputs, (schemas.WAYS, schemas.POINTS))
        )
        scans = dict(zip(("way", "point"), run_concurrently(store.spark, *scan_jobs)))
    if scans["way"].unreadable is None:
        raise ValueError(
            "only tables that are stored as text can have unreadable records"
        )
    columns = "file", "line", "problem", "field", "record"
    return union_all(
        *(
            scan.unreadable.select(lit(kind).alias("source"), *columns)
            for kind, scan in scans.items()
        )
    )
