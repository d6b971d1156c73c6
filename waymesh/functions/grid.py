"""Derive node ids from coordinates.

A node id is computed from a vertex's rounded coordinates and its layer. Coincident vertices get the
same id, so ways are connected by grouping and no spatial search is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from waymesh.functions.geodesy import HERE, CoordinateColumns

# Cell coordinates are in microdegrees at every resolution; a map tile is 0.05 degrees wide.
CELL_DECIMALS = 6
TILE_CELLS = 50_000

# Above these limits, node ids overflow 64 bits even on layer 1.
MAX_RESOLUTION = 9
MAX_PRIME = 2_900_000_000


@dataclass(frozen=True)
class Grid:
    """Node id settings: coordinate precision in decimal places, the id multiplier, and a way's layer tag key."""

    resolution: int = 6
    prime: int = 8_005_121
    layer_key: str = "topo:layer"

    def __post_init__(self) -> None:
        if (
            type(self.resolution) is not int
            or not 1 <= self.resolution <= MAX_RESOLUTION
        ):
            raise ValueError(
                f"the resolution must be an integer from 1 to {MAX_RESOLUTION}, not {self.resolution!r}"
            )
        if type(self.prime) is not int or not 2 <= self.prime <= MAX_PRIME:
            raise ValueError(
                f"the prime must be an integer from 2 to {MAX_PRIME}, not {self.prime!r}"
            )

    @property
    def start_layer_key(self) -> str:
        """The tag key that overrides the layer of a way's first vertex."""
        return f"{self.layer_key}:start"

    @property
    def safe_layer(self) -> int:
        """The highest layer at which no valid coordinate overflows a 64-bit node id."""
        cells_per_degree = 10**CELL_DECIMALS
        return (2**63 - 1) // (
            90 * cells_per_degree + self.prime * (180 * cells_per_degree + self.prime)
        )

    def cell_sql(self, degrees: str) -> str:
        """Snap a coordinate to the grid in microdegrees, using 15 significant digits and rounding half away from zero.

        The digit limit only matters very close to a rounding tie, so the number is formatted only in that case.
        """
        magnitude = f"abs({degrees})"
        scale = f"1e{self.resolution}"
        floored = f"floor({magnitude} * {scale})"
        midpoint = f"(({floored} + 0.5D) / {scale})"
        normalized = f"double(format_number({magnitude}, '0.##############E0'))"
        rounds_up = f"{magnitude} >= {midpoint} OR ({magnitude} > {midpoint} * (1 - 1e-14) AND {normalized} >= {midpoint})"
        rounded = f"if({degrees} < 0, -1, 1) * ({floored} + int({rounds_up}))"
        extra_decimals = self.resolution - CELL_DECIMALS
        if extra_decimals <= 0:
            return f"({rounded} * {10**-extra_decimals})"
        return f"CAST({rounded} * 1e-{extra_decimals}BD AS DECIMAL(12, 3))"

    def cell(self, degrees: str) -> Column:
        return expr(self.cell_sql(degrees))

    def cell_id_sql(self, x: str, y: str, layer: str) -> str:
        """Compute `(y + prime * (x + prime)) * layer` exactly, rounding only at the end; null on 64-bit overflow."""
        if self.resolution <= CELL_DECIMALS:
            return f"try_multiply({y} + {self.prime}L * ({x} + {self.prime}L), bigint({layer}))"
        return f"try_cast(round(({y} + {self.prime}BD * ({x} + {self.prime}BD)) * {layer}) AS BIGINT)"

    def node_id_sql(self, coords: CoordinateColumns, layer: str) -> str:
        return self.cell_id_sql(
            self.cell_sql(coords.lon), self.cell_sql(coords.lat), layer
        )

    def node_id(self, coords: CoordinateColumns = HERE, layer: str = "1") -> Column:
        return expr(self.node_id_sql(coords, layer))

    def tile(self, degrees: str) -> Column:
        """Return the map tile column for a longitude, or the tile row for a latitude."""
        return expr(f"int(floor({self.cell_sql(degrees)} / {TILE_CELLS}))")

    def tile_name(self, coords: CoordinateColumns = HERE) -> Column:
        """Return a point's map tile as `column/row`."""
        return concat(
            self.tile(coords.lon).cast("string"),
            lit("/"),
            self.tile(coords.lat).cast("string"),
        )


DEFAULT_GRID = Grid()
