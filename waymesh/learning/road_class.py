"""Road class prediction from shape, connectivity and other tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, nullif

from waymesh.functions.tags import tag_items, tag_text
from waymesh.learning.features import (
    features_to_tokens,
    extract_way_features,
    save_and_reload_model,
    explode_tokens,
    with_split,
)
from waymesh.operators.network import Network
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import stage, stage_measured

# Each class is smoothed with this many pseudo-observations that follow the overall token frequencies.
_SMOOTHING_PSEUDO_COUNT = 2
# Logarithms are summed as fixed-point integers with this scale factor.
_FIXED_POINT_SCALE = 1_000_000


def _fit_naive_bayes(train: DataFrame, n_train: int) -> DataFrame:
    """Return the `classes` each `token` occurs with, including their log `weight` and their `cost` per known token.

    Every way has the empty token, so its row lists all classes and holds their priors.
    """
    counts = stage(
        explode_tokens(train, "actual")
        .groupBy("token", "actual")
        .agg(count("*").alias("together"))
    )
    class_counts = counts.where("token = ''").selectExpr(
        "actual", "together AS in_class"
    )
    token_counts = counts.groupBy("token").agg(F.sum("together").alias("with_token"))
    weight = f"ln(1 + together * {n_train}D / ({_SMOOTHING_PSEUDO_COUNT} * with_token)) + if(token = '', ln(in_class), 0)"
    class_struct = f"""named_struct('class', actual, 'weight', bigint({_FIXED_POINT_SCALE} * ({weight})),
        'cost', bigint({_FIXED_POINT_SCALE} * ln(in_class + {_SMOOTHING_PSEUDO_COUNT})))"""
    joined = salted_join(
        salted_join(counts, class_counts, "actual"), token_counts, "token"
    )
    return joined.groupBy("token").agg(expr(f"collect_list({class_struct}) AS classes"))


def predict_classes(network: Network, model_path: str) -> DataFrame:
    """Fit naive Bayes on the training split, save it, and use it to predict each way's class with a confidence.

    The model is a count-based table applied with a join, so it retains every class and every token.
    """
    features = extract_way_features(network).select(
        "way_id",
        nullif(tag_text("highway"), lit("")).alias("actual"),
        concat(features_to_tokens("traits"), tag_items(without=("highway",))).alias(
            "tokens"
        ),
    )
    ways, metrics = stage_measured(
        with_split(features), train=expr("count_if(split = 'train')")
    )
    model = save_and_reload_model(
        _fit_naive_bayes(ways.where("split = 'train'"), metrics["train"]), model_path
    )
    known_tokens = salted_join(explode_tokens(ways, "way_id"), model, "token")
    contributions = known_tokens.selectExpr(
        "*", "count(*) OVER (PARTITION BY way_id) AS known"
    ).selectExpr("way_id", "known", "inline(classes)")
    scores = contributions.groupBy("way_id", "class").agg(
        expr("sum(weight) - max(known * cost) AS score")
    )
    ranked = scores.groupBy("way_id").agg(
        expr("sort_array(collect_list(struct(score, class)), false) AS ranked")
    )
    sum_exp = f"aggregate(ranked, 0D, (sum, each) -> sum + exp((each.score - ranked[0].score) / {_FIXED_POINT_SCALE}))"
    return ways.join(ranked, "way_id", "left").selectExpr(
        "way_id",
        "split",
        "actual",
        "get(ranked, 0).class AS predicted",
        f"1 / {sum_exp} AS confidence",
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test split's size (`test_ways`) and `accuracy`."""
    return predictions.where("split = 'test'").selectExpr(
        "count(*) AS test_ways", "avg(int(predicted = actual)) AS accuracy"
    )
