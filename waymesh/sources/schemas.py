"""Required schemas for each table type."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, MapType, StructType, VariantType

Schema = dict[str, str]

WAYS: Schema = {
    "osm_id": "BIGINT",
    "arc_uuid": "STRING",
    "geom": "STRING",
    "tags": "STRING",
}
POINTS: Schema = {"geom": "STRING", "tags": "STRING"}
ARC_VERTICES: Schema = {
    "arc_uuid": "STRING",
    "path": "ARRAY<INT>",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
}
ZONES: Schema = {"zone_id": "BIGINT", "geom": "STRING"}

TOPOLOGY_WAYS: Schema = {
    "way_id": "BIGINT",
    "arc_uuid": "STRING",
    "geom": "STRING",
    "tags": "STRING",
}
TOPOLOGY_NODES: Schema = {
    "node_id": "BIGINT",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
    "tags": "STRING",
}
TOPOLOGY_LINKS: Schema = {
    "way_id": "BIGINT",
    "node_id": "BIGINT",
    "position": "INT",
    "arc_uuid": "STRING",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
}

_EDIT: Schema = {
    "edit_id": "BIGINT",
    "edited_at": "TIMESTAMP_LTZ",
    "received_at": "TIMESTAMP_LTZ",
}
WAY_EDITS: Schema = _EDIT | {"editor": "STRING", "op": "STRING"} | WAYS
POINT_EDITS: Schema = _EDIT | POINTS

# Alternative names for the ID and coordinate columns in externally built topology tables.
_COLUMN_ALIASES = {
    "osrm_way_id": "way_id",
    "osrm_node_id": "node_id",
    "abscisse": "lon",
    "ordonnee": "lat",
}


def standard_name(column: str) -> str:
    return _COLUMN_ALIASES.get(column.lower(), column.lower())


def ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def from_ddl(ddl_string: str) -> Schema:
    return {
        field.name: field.dataType.simpleString().upper()
        for field in StructType.fromDDL(ddl_string)
    }


def conform(
    df: DataFrame,
    schema: Schema,
    table_name: str = "the table",
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and cast the schema's columns. Missing `optional` columns become null; other missing columns raise.

    `geom` may be binary instead of a string, and `tags` may be a map, struct or variant instead of a JSON string.
    """
    fields = {field.name.lower(): field for field in df.schema}
    fields = {
        name: fields[alias]
        for alias, name in _COLUMN_ALIASES.items()
        if alias in fields
    } | fields
    if missing := [
        name for name in schema if name not in fields and name not in optional
    ]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")

    def build_column_expr(name: str) -> str:
        source, dtype = (
            (fields[name].name, fields[name].dataType)
            if name in fields
            else ("NULL", None)
        )
        if name == "geom" and isinstance(dtype, BinaryType):
            return source
        if name == "tags" and isinstance(dtype, MapType | StructType | VariantType):
            return f"to_json({source})"
        return f"CAST({source} AS {schema[name]})"

    return df.selectExpr(*(f"{build_column_expr(name)} AS {name}" for name in schema))
