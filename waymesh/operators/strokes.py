"""Spatial joins on line segments, using a longitude/latitude grid index.

A segment is indexed by the fine cells it intersects, so cost scales with its length rather than its bounding box.
A very long segment, such as a ferry route or a line to a misplaced vertex, is first split into coarse areas and
indexed by fine cells only in areas that contain join candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    expr,
    struct,
    xxhash64,
)

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.geodesy import FROM, METRES_PER_DEGREE, TO
from waymesh.functions.geometry import explode_line_segments
from waymesh.functions.grid import DEFAULT_GRID, Grid
from waymesh.operators.proximity import hot_cell_threshold, join_on_cells
from waymesh.operators.sieve import prefilter_by_keys, sparse_join
from waymesh.operators.skew import HotKeys, hot_keys
from waymesh.operators.ways import filter_linked_ways
from waymesh.sources.scratch import stage

SEGMENT_ENDPOINTS = [*FROM, *TO]

_CELL_DEGREES_BY_LEVEL = {"spot": 2**-13, "cell": 2**-10, "area": 2**-3}
_EPSILON = "1e-9"
_IS_LONG = f"abs(to_lon - from_lon) + abs(to_lat - from_lat) > {_CELL_DEGREES_BY_LEVEL['area']}D"
_AREA_KEYS = ["area_x", "area_y"]
_CELL = "xxhash64(cell_x, cell_y) AS cell"
_PER_LON = f"({METRES_PER_DEGREE}D * cos(radians(lat)))"
_PER_LAT = f"{METRES_PER_DEGREE}D"


def _grid_range_sql(
    level: str, axis: str, low: str, high: str, in_area: bool = False
) -> str:
    """Build SQL that explodes a coordinate range into grid indices along `axis` at the given `level`."""
    first, last = (
        f"floor(({low} - {_EPSILON}) / {_CELL_DEGREES_BY_LEVEL[level]}D)",
        f"floor(({high} + {_EPSILON}) / {_CELL_DEGREES_BY_LEVEL[level]}D)",
    )
    if in_area:
        cells_per_side = int(
            _CELL_DEGREES_BY_LEVEL["area"] / _CELL_DEGREES_BY_LEVEL["cell"]
        )
        start = f"area_{axis} * {cells_per_side}"
        first, last = (
            f"least(greatest({bound}, {start}), {start} + {cells_per_side - 1})"
            for bound in (first, last)
        )
    return f"explode(sequence({first}, {last})) AS {level}_{axis}"


def _explode_segment_cells(
    segments: DataFrame, level: str, in_area: bool = False
) -> DataFrame:
    """Explode each segment into one row per grid cell it intersects at the given `level`."""
    west = "least(from_lon, to_lon)"
    east = "greatest(from_lon, to_lon)"
    cell_size = f"{_CELL_DEGREES_BY_LEVEL[level]}D"

    def interpolate_lat(lon: str, vertical_fallback: str) -> str:
        fraction = (
            f"(least(greatest({lon}, {west}), {east}) - from_lon) / (to_lon - from_lon)"
        )
        return f"if(from_lon = to_lon, {vertical_fallback}, from_lat + {fraction} * (to_lat - from_lat))"

    grid_columns = segments.selectExpr(
        "*", _grid_range_sql(level, "x", west, east, in_area)
    ).selectExpr(
        "*",
        f"{interpolate_lat(f'{level}_x * {cell_size} - {_EPSILON}', 'from_lat')} AS enters",
        f"{interpolate_lat(f'({level}_x + 1) * {cell_size} + {_EPSILON}', 'to_lat')} AS leaves",
    )
    y_range_sql = _grid_range_sql(
        level, "y", "least(enters, leaves)", "greatest(enters, leaves)", in_area
    )
    return grid_columns.selectExpr("*", y_range_sql).drop("enters", "leaves")


def _explode_nearby_cells(
    points: DataFrame, level: str, lon_radius: str, lat_radius: str
) -> DataFrame:
    """Explode each point into one row per grid cell at `level` within the given radii, in degrees."""
    x_range_sql = _grid_range_sql(
        level,
        "x",
        f"greatest(lon - {lon_radius}, -180)",
        f"least(lon + {lon_radius}, 180)",
    )
    y_range_sql = _grid_range_sql(
        level, "y", f"lat - {lat_radius}", f"lat + {lat_radius}"
    )
    return points.selectExpr("*", x_range_sql).selectExpr("*", y_range_sql)


def _index_segments_by_cell(
    segments: DataFrame, candidate_areas: DataFrame
) -> DataFrame:
    """Return one row per segment and `cell` it intersects. Long segments are indexed only in `candidate_areas`."""
    long_parts = _explode_segment_cells(segments.where(_IS_LONG), "area").join(
        candidate_areas.select(*_AREA_KEYS).distinct(), _AREA_KEYS, "left_semi"
    )
    short_cells = _explode_segment_cells(segments.where(f"NOT {_IS_LONG}"), "cell")
    long_cells = _explode_segment_cells(long_parts, "cell", in_area=True)
    return short_cells.selectExpr(*segments.columns, _CELL).union(
        long_cells.selectExpr(*segments.columns, _CELL)
    )


def prefilter_nearby_segments(
    points: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    """Keep segments within `radius_m` of any point, without a shuffle. May return false positives and duplicates."""
    level = (
        "spot"
        if radius_m < _CELL_DEGREES_BY_LEVEL["spot"] * METRES_PER_DEGREE
        else "cell"
    )
    nearby_cells = _explode_nearby_cells(
        points, level, f"{radius_m} / {_PER_LON}", f"{radius_m} / {_PER_LAT}"
    )
    short_segments = prefilter_by_keys(
        _explode_segment_cells(segments.where(f"NOT {_IS_LONG}"), level),
        nearby_cells.select(f"{level}_x", f"{level}_y"),
    )
    return short_segments.select(segments.columns).union(segments.where(_IS_LONG))


def join_nearby_segments(
    points: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    """Join points to segments within `radius_m`, measured in a planar projection centred on the point.

    `along` is the fractional position (0 to 1) of the closest point on the segment. May return duplicate pairs.
    """
    radii_deg = f"{radius_m} / {_PER_LON}", f"{radius_m} / {_PER_LAT}"
    point_cells = _explode_nearby_cells(points, "cell", *radii_deg).selectExpr(
        *points.columns, _CELL
    )
    projected = join_on_cells(
        point_cells,
        _index_segments_by_cell(
            segments, _explode_nearby_cells(points, "area", *radii_deg)
        ),
    ).selectExpr(
        "*",
        f"(from_lon - lon) * {_PER_LON} AS east",
        f"(from_lat - lat) * {_PER_LAT} AS north",
        f"(to_lon - from_lon) * {_PER_LON} AS run",
        f"(to_lat - from_lat) * {_PER_LAT} AS rise",
    )
    along_sql = "least(greatest(coalesce(try_divide(-(east * run + north * rise), run * run + rise * rise), 0), 0), 1)"
    closest_points = with_computed(projected, along=expr(along_sql))
    distances = closest_points.withColumn(
        "distance_m",
        expr("sqrt(pow(east + along * run, 2) + pow(north + along * rise, 2))"),
    )
    return distances.where(f"distance_m <= {radius_m}").drop(
        "east", "north", "run", "rise"
    )


def _orientation_sql(segment: str, endpoint: str) -> str:
    """Build SQL for twice the signed area of the segment-endpoint triangle: positive if `endpoint` is on the left."""
    return (
        f"(({segment}.to_lon - {segment}.from_lon) * ({endpoint}_lat - {segment}.from_lat)"
        f" - ({segment}.to_lat - {segment}.from_lat) * ({endpoint}_lon - {segment}.from_lon))"
    )


def _endpoint_cell_hashes(grid: Grid, prefix: str = "") -> list[Column]:
    """Hash the grid cell of each endpoint of a segment."""
    return [
        xxhash64(*(grid.cell(f"{prefix}{axis}") for axis in endpoint))
        for endpoint in (FROM, TO)
    ]


def _crossing_shapes(segments: DataFrame, grid: Grid) -> DataFrame:
    """Return the distinct pairs `a` and `b` of segment geometries that cross, in both orders."""
    segments = stage(segments.distinct())
    endpoints = segments.select(
        explode(array(*_endpoint_cell_hashes(grid))).alias("tip")
    )
    hubs = hot_keys(endpoints, "tip", hot_cell_threshold(segments.sparkSession))
    segments = _with_hub(segments, hubs, grid) if hubs else segments
    # Long segments can also cross each other in areas with no short segments, so use the area as a join key too.
    long_segment_areas = _explode_segment_cells(
        segments.where(_IS_LONG), "area"
    ).selectExpr(*segments.columns, "xxhash64(0, area_x, area_y)")
    cells = _index_segments_by_cell(
        segments, _explode_segment_cells(segments.where(f"NOT {_IS_LONG}"), "area")
    ).union(long_segment_areas)
    left, right = (
        cells.select("cell", struct(*segments.columns).alias(side))
        for side in ("a", "b")
    )
    if hubs:
        left, right = _split_cells_by_hub(left, right)

    def straddles_sql(segment: str, other: str) -> str:
        return f"signum({_orientation_sql(segment, f'{other}.from')}) * signum({_orientation_sql(segment, f'{other}.to')}) < 0"

    crossing_sql = f"""a.layer = b.layer AND if(a.from_lon = b.from_lon, a.from_lat < b.from_lat, a.from_lon < b.from_lon)
        AND {straddles_sql('a', 'b')} AND {straddles_sql('b', 'a')}"""
    shares_endpoint_cell = arrays_overlap(
        *(array(*_endpoint_cell_hashes(grid, f"{side}.")) for side in ("a", "b"))
    )
    pairs = with_computed(
        join_on_cells(left, right).where(crossing_sql).distinct(),
        touch=shares_endpoint_cell,
    ).where("NOT touch")
    pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    return pairs.select(
        *(col(side).dropFields("hub").alias(side) for side in ("a", "b"))
    )


def _with_hub(segments: DataFrame, hubs: HotKeys, grid: Grid) -> DataFrame:
    """Add `hub`: the first of a segment's endpoint cell hashes that is a hot key, or null if neither is."""
    hashed = segments.withColumns(
        dict(zip(("from_tip", "to_tip"), _endpoint_cell_hashes(grid)))
    )
    salted = hubs.with_salts(
        hubs.with_salts(hashed, col("from_tip"), "from_salts"),
        col("to_tip"),
        "to_salts",
    )
    hub_sql = "CASE WHEN from_salts > 1 THEN from_tip WHEN to_salts > 1 THEN to_tip END AS hub"
    return salted.selectExpr(*segments.columns, hub_sql)


def _split_cells_by_hub(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the hub to the cell join key so that segments with the same hub, which cannot cross, are never paired."""
    cell_hubs = stage(right.selectExpr("cell", "b.hub AS party").dropna().distinct())
    replicated_left = union_all(
        left, sparse_join(left, cell_hubs, "cell").where("NOT party <=> a.hub")
    )
    return (
        replicated_left.selectExpr("xxhash64(cell, party) AS cell", "a"),
        right.selectExpr("xxhash64(cell, b.hub) AS cell", "b"),
    )


def find_crossings(
    validated_ways: DataFrame, grid: Grid = DEFAULT_GRID, *, is_staged: bool = False
) -> DataFrame:
    """Find same-layer segments of different linked ways that cross in their interiors and share no endpoint cell.

    Segment geometries are deduplicated before comparison, and only those that cross are joined back to their ways.
    Set `is_staged` if the input is already staged, to avoid staging its segments again.
    """
    geometry_cols = ["layer", *SEGMENT_ENDPOINTS]
    segments = explode_line_segments(
        filter_linked_ways(validated_ways).withColumnRenamed("way_layer", "layer"),
        "way_id",
        "layer",
    )
    segments = segments.where("from_lon != to_lon OR from_lat != to_lat")
    segments = segments if is_staged else stage(segments)
    crossings = _crossing_shapes(segments.select(*geometry_cols), grid)
    for side in ("a", "b"):
        id_cols = expr(f"way_id AS way_{side}"), expr(f"position AS position_{side}")
        crossings = sparse_join(
            segments.select(struct(*geometry_cols).alias(side), *id_cols),
            stage(crossings),
            side,
        )
    fraction = f"{_orientation_sql('b', 'a.from')} / ({_orientation_sql('b', 'a.from')} - {_orientation_sql('b', 'a.to')})"
    return crossings.where("way_a < way_b").selectExpr(
        "way_a",
        "position_a",
        "way_b",
        "position_b",
        "a.layer",
        f"a.from_lon + {fraction} * (a.to_lon - a.from_lon) AS lon",
        f"a.from_lat + {fraction} * (a.to_lat - a.from_lat) AS lat",
    )
