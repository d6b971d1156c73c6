"""K-means clustering into compact regions, treating longitude and latitude as planar coordinates."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr, least, lit, width_bucket

Centroid = tuple[float, float]


def assign(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Assign each point to its nearest centroid, adding `region`, `centre_lon` and `centre_lat`."""
    lons, lats = (
        f"array({', '.join(f'{centroid[axis]!r}D' for centroid in centroids)})"
        for axis in (0, 1)
    )
    costs = ", ".join(
        f"pow(lon - ({lon!r}D), 2) + pow(lat - ({lat!r}D), 2)" for lon, lat in centroids
    )
    with_costs = points.selectExpr("*", f"array({costs}) AS costs")
    assigned = with_costs.selectExpr(
        *points.columns, "int(array_position(costs, array_min(costs)) - 1) AS region"
    )
    return assigned.selectExpr(
        "*", f"{lons}[region] AS centre_lon", f"{lats}[region] AS centre_lat"
    )


def fit_centroids(
    points: DataFrame, grid_size: int, tolerance: float = 0.01
) -> list[Centroid]:
    """Fit centroids until another update would reduce the cost by no more than the relative `tolerance`.

    Lloyd's algorithm is initialised from a regular grid over the bounding box, which MLlib does not support.
    The cost never increases, so the result is never worse than that grid. The centroid of an empty region is
    reused to split the highest-cost region. Each iteration is one aggregation that returns a row per region.
    """
    bbox = points.agg(
        *(expr(f"array(min({axis}), max({axis}))") for axis in ("lon", "lat"))
    ).first()
    if bbox[0][0] is None:
        return [(0.0, 0.0)]
    buckets = (
        width_bucket(axis, lit(low), lit(high), grid_size)
        for axis, (low, high) in zip(("lon", "lat"), bbox)
    )
    cells = points.groupBy(*(least(bucket, lit(grid_size)) for bucket in buckets))
    centroids = sorted(
        (row.mean_lon, row.mean_lat)
        for row in cells.agg(_rounded_mean("lon"), _rounded_mean("lat")).collect()
    )
    while True:
        regions = _summarise_regions(assign(points, centroids))
        gain = sum(region.gain for region in regions)
        cost = sum(region.cost for region in regions)
        splittable = sorted(
            (region for region in regions if region.is_spread),
            key=lambda region: -region.cost,
        )
        to_split = splittable[: grid_size**2 - len(regions)]
        if not to_split and gain <= tolerance * cost:
            return centroids
        means = [
            (region.mean_lon, region.mean_lat)
            for region in regions
            if region not in to_split
        ]
        centroids = sorted(
            means
            + [centroid for region in to_split for centroid in _split_centroid(region)]
        )


def _rounded_mean(axis: str) -> Column:
    """Return the mean of a coordinate, rounded so that it does not depend on summation order."""
    return expr(
        f"if(min({axis}) = max({axis}), min({axis}), round(avg({axis}), 10)) AS mean_{axis}"
    )


def _summarise_regions(assigned: DataFrame) -> list[Row]:
    """Collect each region's mean, `cost` and spread, and the `gain` from moving its centroid to the mean."""
    regions = assigned.groupBy("region", "centre_lon", "centre_lat").agg(
        count("*").alias("size"),
        expr("sum(pow(lon - centre_lon, 2) + pow(lat - centre_lat, 2)) AS cost"),
        expr("stddev_pop(lon) >= stddev_pop(lat) AS is_wide"),
        expr("greatest(stddev_pop(lon), stddev_pop(lat)) > 1e-8 AS is_spread"),
        _rounded_mean("lon"),
        _rounded_mean("lat"),
    )
    gain = (
        "size * (pow(mean_lon - centre_lon, 2) + pow(mean_lat - centre_lat, 2)) AS gain"
    )
    return sorted(regions.selectExpr("*", gain).collect())


def _split_centroid(region: Row) -> list[Centroid]:
    """Return two centroids slightly offset to either side of the region's mean, along its higher-variance axis."""
    d_lon, d_lat = (1e-9, 0.0) if region.is_wide else (0.0, 1e-9)
    return [
        (region.mean_lon - d_lon, region.mean_lat - d_lat),
        (region.mean_lon + d_lon, region.mean_lat + d_lat),
    ]
