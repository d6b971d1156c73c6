"""Anomaly scores for ways relative to their road class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from waymesh.functions.frames import union_all, with_computed
from waymesh.functions.tags import exported_tags
from waymesh.learning.features import extract_way_features
from waymesh.operators.network import Network
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import stage, stage_concurrently

_CONNECTIVITY_FEATURES = ("junctions", "loose_ends")
_TRAIT_KEYS = ["highway", "family", "trait"]


def _surprisal(expected: str, observed: str) -> Column:
    """Return ln(expected / observed), floored at 0, as a decimal so that sums are order-independent."""
    return expr(f"CAST(ln(greatest(({expected}) / ({observed}), 1)) AS DECIMAL(8, 4))")


def compute_anomaly_scores(network: Network) -> DataFrame:
    """Return every stored way with a histogram-based outlier `score` and its top contributing feature as `reason`.

    A value's surprisal measures how much rarer it is within the class than a typical way's value (Goldstein and
    Dengel, 2012), so high-cardinality tags such as names contribute little. Every tag key is scored, with decimal
    values rounded. Having a key that is rare in the class, or missing one that is common, also adds surprisal.

    The score sums the tag, shape and connectivity surprisals. A single defect affects many shape or connectivity
    features at once, so each of these two families contributes only its maximum. A typical way scores 0.
    """
    rounded_value = r"if(tag.value RLIKE r'^\d+\.\d+$', format_number(double(tag.value), '0'), tag.value)"
    structure = f"""transform(map_entries(traits), trait -> named_struct(
        'family', if(trait.key IN {_CONNECTIVITY_FEATURES}, 'connections', 'shape'), 'trait', trait.key,
        'value', trait.value))"""
    tags = f"""transform(filter(tag_list, tag -> tag.key != 'highway'),
        tag -> named_struct('family', 'tags', 'trait', tag.key, 'value', {rounded_value}))"""
    highway = "coalesce(get(filter(tag_list, tag -> tag.key = 'highway'), 0).value, '') AS highway"
    features = with_computed(extract_way_features(network), tag_list=exported_tags())
    ways = stage(
        features.selectExpr(
            "way_id",
            highway,
            "tag_list.key AS keys",
            f"concat({structure}, {tags}) AS seen",
        )
    )
    observed = ways.selectExpr("way_id", "highway", "inline(seen)")

    counts = stage(
        observed.groupBy(*_TRAIT_KEYS, "value").agg(count("*").alias("ways"))
    )
    typical_count = "sum(CAST(ways AS DECIMAL(18)) * ways) / sum(ways) AS typical"
    stats = stage(
        counts.groupBy(*_TRAIT_KEYS).agg(
            F.sum("ways").alias("having"), expr(typical_count)
        )
    )
    stats = salted_join(
        stats,
        stats.groupBy("highway").agg(F.max("having").alias("in_class")),
        "highway",
    )
    surprisal = _surprisal("typical", "ways") + _surprisal(
        "in_class - having", "having"
    )
    missing_key_penalty = struct(
        "trait", _surprisal("having", "in_class - having").alias("surprise")
    )
    surprisals, common_keys = stage_concurrently(
        salted_join(counts, stats, _TRAIT_KEYS).select(
            *_TRAIT_KEYS, "value", surprisal.alias("surprise")
        ),
        stats.where("2 * having > in_class AND having < in_class")
        .groupBy("highway")
        .agg(collect_list(missing_key_penalty).alias("usual")),
    )
    missing_keys = salted_join(ways.drop("seen"), common_keys, "highway").selectExpr(
        "way_id",
        "highway",
        "'tags' AS family",
        "inline(filter(usual, key -> NOT array_contains(keys, key.trait)))",
    )
    scored = union_all(
        salted_join(observed, surprisals, [*_TRAIT_KEYS, "value"]), missing_keys
    )
    score = """double(sum(if(family = 'tags', surprise, 0))
        + max(if(family = 'connections', surprise, 0)) + max(if(family = 'shape', surprise, 0))) AS score"""
    reason = "if(surprise > 0, coalesce(concat(trait, '=', value), concat('no ', trait)), NULL)"
    return scored.groupBy("way_id", "highway").agg(
        expr(score),
        expr(f"max_by({reason}, struct(surprise, trait, family)) AS reason"),
    )
