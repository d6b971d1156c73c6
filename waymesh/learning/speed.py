"""Speed limit estimation from geometry and other tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr

from waymesh.functions.frames import with_computed
from waymesh.functions.geometry import shape_length_m, with_parsed_geometry
from waymesh.functions.tags import tag_items, tag_text
from waymesh.learning.features import (
    features_to_tokens,
    log2_bucket_sql,
    save_and_reload_model,
    explode_tokens,
    with_split,
)
from waymesh.operators.skew import salted_join, repartition_if_small
from waymesh.sources.scratch import stage_measured

# Pseudo-count for shrinking a token's variance towards its key's, and a key's towards the global variance.
_SMOOTHING_PSEUDO_COUNT = 4
# Tokens are highly correlated, so the most reliable one should count for more than inverse-variance weighting allows.
_WEIGHT_EXPONENT = 4


def _fit_token_means(train: DataFrame) -> DataFrame:
    """Return each `token`'s `mean` speed and a `weight` that increases as its estimated prediction error falls.

    A rare token's weight depends mostly on the pooled variance of the tokens that share its key.
    """
    sums = (
        explode_tokens(train, "actual")
        .groupBy("token")
        .agg(
            count("*").alias("ways"),
            F.sum("actual").alias("total"),
            expr("sum(actual * actual) AS squares"),
        )
    )
    sum_sq_dev = "bigint(round(squares - total / ways * total)) AS scatter"
    tokens, metrics = stage_measured(
        sums.selectExpr(
            "token",
            "substring_index(token, '=', 1) AS key",
            "ways",
            "total / ways AS mean",
            sum_sq_dev,
        ),
        variance=expr("greatest(max(if(token = '', scatter / ways, 0)), 1)"),
    )
    global_var = f"{metrics['variance']}D"
    pooled_var = f"(sum(scatter) + {_SMOOTHING_PSEUDO_COUNT} * {global_var}) / (sum(ways - 1) + {_SMOOTHING_PSEUDO_COUNT}) AS key_variance"
    error_var = f"(scatter + {_SMOOTHING_PSEUDO_COUNT} * key_variance) / (ways - 1 + {_SMOOTHING_PSEUDO_COUNT}) * (1 + 1 / ways)"
    weight = f"pow({global_var} / ({error_var} + {global_var} / 1000), {_WEIGHT_EXPONENT}) AS weight"
    return salted_join(
        tokens, tokens.groupBy("key").agg(expr(pooled_var)), "key"
    ).selectExpr("token", "mean", weight)


def estimate_speeds(ways: DataFrame, model_path: str) -> DataFrame:
    """Fit and save per-token mean speeds on the training split, and predict a weighted mean over each way's tokens.

    Only plain numbers of one to three digits are used as labels. Predictions are clamped to the training label range.
    """
    enriched = with_computed(
        with_parsed_geometry(repartition_if_small(ways)),
        speed=tag_text("maxspeed"),
        length_m=shape_length_m(),
    )
    shape_tokens = features_to_tokens(
        f"map('length', {log2_bucket_sql('length_m')}, 'vertices', {log2_bucket_sql('size(vertices)')})"
    )
    features = enriched.select(
        "way_id",
        expr(
            r"CASE WHEN speed RLIKE r'^[0-9]{1,3}\z' THEN nullif(int(speed), 0) END AS actual"
        ),
        concat(shape_tokens, tag_items(without=("maxspeed",))).alias("tokens"),
    )
    label = "if(split = 'train', actual, NULL)"
    dataset, bounds = stage_measured(
        with_split(features), low=expr(f"min({label})"), high=expr(f"max({label})")
    )
    if bounds["low"] is None:
        return dataset.selectExpr(
            "way_id", "split", "actual", "double(NULL) AS predicted"
        )

    model = save_and_reload_model(
        _fit_token_means(dataset.where("split = 'train'")), model_path
    )
    weighted_sum, total_weight = (
        f"sum(CAST({term} AS DECIMAL(26, 8)))" for term in ("weight * mean", "weight")
    )
    predicted = f"least(greatest(double({weighted_sum}) / double({total_weight}), {bounds['low']}), {bounds['high']}) AS predicted"
    known_tokens = salted_join(
        explode_tokens(dataset, "way_id", "split", "actual"), model, "token"
    )
    return known_tokens.groupBy("way_id", "split", "actual").agg(expr(predicted))


def evaluate_mae(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test split's size (`test_ways`) and `mean_absolute_error`."""
    test_split = predictions.where("split = 'test'")
    return test_split.selectExpr(
        "count(*) AS test_ways", "avg(abs(predicted - actual)) AS mean_absolute_error"
    )
