"""Categorical feature extraction for ways, and the train/test split.

Every model in this package is fitted from integer counts of these features. Integer sums are
order-independent, so the same input produces the same model regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from waymesh.functions.geodesy import distance_sql, place
from waymesh.operators.network import Network

_TEST_SPLIT_MODULUS = 5


def with_split(ways: DataFrame) -> DataFrame:
    """Add a `split` column: `unlabelled` if `actual` is null, `test` for one id in five, otherwise `train`."""
    split = f"CASE WHEN actual IS NULL THEN 'unlabelled' WHEN way_id % {_TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    return ways.withColumn("split", expr(split))


def log2_bucket_sql(value: str) -> str:
    """Return SQL that rounds `value` down to a power of two (0 if below 1) and casts it to a string."""
    return f"string(if({value} < 1, 0, bigint(pow(2, floor(log2({value}))))))"


def extract_way_features(network: Network) -> DataFrame:
    """Return every stored way with its `tags` and a `traits` map of shape and connectivity features."""
    junctions = (
        network.links.groupBy("node_id")
        .agg(expr("min(way_id) != max(way_id) AS is_shared"))
        .where("is_shared")
    )
    steps = network.join_by_node(network.steps(), junctions, "to_node", "left")
    step_struct = "struct(step, to_node, to_lon, to_lat, is_shared)"
    way_stats = steps.groupBy("way_id").agg(
        count("*").alias("entries"),
        count("is_shared").alias("shared"),
        expr("count_if(from_node = to_node) AS stutters"),
        expr("sum(bigint(length_m * 1000)) / 1000 AS length_m"),
        F.max("length_m").alias("longest_m"),
        expr(f"min({step_struct}) AS head"),
        expr(f"max({step_struct}) AS tail"),
    )
    direct_m = distance_sql(place("head.to_"), place("tail.to_"))
    detour_tenths = f"10 * (try_divide(length_m, {direct_m}) - 1)"
    features = {
        "nodes": log2_bucket_sql("entries"),
        "length": log2_bucket_sql("length_m"),
        "longest_segment": log2_bucket_sql("longest_m"),
        "winding": f"if(head.to_node = tail.to_node, 'closed', {log2_bucket_sql(detour_tenths)})",
        "stutters": "string(stutters > 0)",
        "junctions": log2_bucket_sql("shared"),
        "loose_ends": "string(int(head.is_shared IS NULL) + int(tail.is_shared IS NULL))",
    }
    map_args = ", ".join(
        f"'{name}', coalesce({value}, 'none')" for name, value in features.items()
    )
    return network.ways.join(way_stats, "way_id", "left").selectExpr(
        "way_id", "tags", f"map({map_args}) AS traits"
    )


def features_to_tokens(feature_map: str) -> Column:
    """Convert a feature map to an array of tag-like `#name=value` tokens."""
    return expr(
        f"transform(map_entries({feature_map}), trait -> concat('#', trait.key, '=', trait.value))"
    )


def explode_tokens(ways: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per way and `token`, adding the empty token so that every way has one known to the model."""
    return ways.selectExpr(
        *keep_cols, "explode(array_union(tokens, array(''))) AS token"
    )


def save_and_reload_model(model: DataFrame, path: str) -> DataFrame:
    model.write.parquet(path, mode="overwrite")
    return model.sparkSession.read.schema(model.schema).parquet(path)
