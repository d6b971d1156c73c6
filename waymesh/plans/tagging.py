"""Tag profiling jobs."""

from pyspark.sql import DataFrame, SparkSession

from waymesh.operators import tag_statistics
from waymesh.operators.document import union_element_tags
from waymesh.sources.dataset import STORED_NAMES, read_table


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tag keys and value types of raw ways and points, including what an export would drop."""
    ways = read_table(spark, data_dir, "input_ways").selectExpr(
        "'way' AS source", "tags"
    )
    points = read_table(spark, data_dir, "input_points").selectExpr(
        "'point' AS source", "tags"
    )
    return tag_statistics.key_profile(ways.union(points), "source")


def top_tag_values(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the most frequent values of each tag key on stored nodes and ways."""
    elements = union_element_tags(
        read_table(spark, data_dir, STORED_NAMES.nodes),
        read_table(spark, data_dir, STORED_NAMES.ways),
    )
    return tag_statistics.top_values(elements, "kind", top_n)


def tag_rules(
    spark: SparkSession,
    data_dir: str,
    support_divisor: int = 100,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between the tags of stored ways, to suggest missing tags and detect anomalous ones."""
    return tag_statistics.association_rules(
        read_table(spark, data_dir, STORED_NAMES.ways), support_divisor, min_confidence
    )
