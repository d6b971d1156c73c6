"""Data profiling and association rule mining for schemaless tags."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, expr, inline

from waymesh.functions.tags import tag_entries, tag_items, typed_tag_entries
from waymesh.operators.skew import repartition_if_small
from waymesh.session import shuffle_partitions
from waymesh.sources.scratch import stage, stage_with_count

_TYPES = ("null", "string", "number", "boolean", "nested")


def key_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Count rows by JSON type, empty strings and exact distinct values for each `group_col` and tag key."""
    tags = repartition_if_small(df).select(group_col, inline(typed_tag_entries()))
    value_counts = tags.groupBy(group_col, col("key").alias("tag_key"), "value").agg(
        count("*").alias("row_count"),
        *(expr(f"count_if(type = '{kind}') AS {kind}_count") for kind in _TYPES),
    )
    return value_counts.groupBy(group_col, "tag_key").agg(
        *(F.sum(f"{kind}_count").alias(f"{kind}_count") for kind in ("row", *_TYPES)),
        expr("sum(if(value = '', row_count, 0)) AS empty_count"),
        count("value").alias("distinct_texts"),
    )


def top_values(df: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent non-empty values per `group_col` and tag key, with relative frequencies."""
    tags = repartition_if_small(df.where("tags IS NOT NULL")).select(
        group_col, inline(tag_entries()).alias("tag_key", "tag_value")
    )
    counts = stage(
        tags.where("tag_value != ''")
        .groupBy(*tags.columns)
        .agg(count("*").alias("element_count"))
    )
    totals = counts.groupBy(group_col, "tag_key").agg(
        F.sum("element_count").alias("total")
    )
    rank_sql = f"row_number() OVER (PARTITION BY {group_col}, tag_key ORDER BY element_count DESC, tag_value) AS place"
    top = (
        counts.selectExpr("*", rank_sql)
        .where(f"place <= {top_n}")
        .join(totals, [group_col, "tag_key"])
    )
    return top.selectExpr(
        group_col,
        "tag_key",
        "place",
        "tag_value",
        "element_count",
        "element_count / total AS share",
    )


def association_rules(
    df: DataFrame, support_denominator: int, min_confidence: float
) -> DataFrame:
    """Mine tag association rules supported by at least two rows and at least 1 / `support_denominator` of all rows."""
    baskets, total = stage_with_count(
        repartition_if_small(df.select("tags")).select(tag_items().alias("items"))
    )
    min_count = max(2, math.ceil(total / support_denominator))
    # FPGrowth uses ceil(minSupport * total), so subtract half a row to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(total, 1)),
        numPartitions=shuffle_partitions(df.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.selectExpr(
        "sort_array(items) AS items", "freq"
    )
    itemsets = stage(itemsets.where(f"freq >= {min_count}"))

    rules = itemsets.where("size(items) > 1").selectExpr(
        "items", "freq AS way_count", "explode(items) AS consequent"
    )
    return (
        rules.withColumn("items", array_remove("items", col("consequent")))
        .join(itemsets, "items")
        .join(
            itemsets.where("size(items) = 1").selectExpr(
                "items[0] AS consequent", "freq AS consequent_count"
            ),
            "consequent",
        )
        .selectExpr(
            "array_join(items, '|') AS antecedent",
            "consequent",
            "way_count",
            "way_count / freq AS confidence",
            f"way_count / freq * {total} / consequent_count AS lift",
        )
        .where(f"confidence >= {min_confidence}D")
    )
