"""Ranking, lag/lead and running sums over data that may be too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from waymesh.sources.scratch import stage


def assign_row_numbers(staged: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add 1-based row numbers without shuffling the rows, and return the result with its row count.

    `staged` must have a `run` column identifying each row's source partition or file split, and an
    `in_run` column that is consecutive within a run. Only one row per run is collected to the driver.
    """
    run_stats = sorted(
        staged.groupBy("run").agg(F.min("in_run"), F.count("*")).collect()
    )
    offsets = list(accumulate((size for _, _, size in run_stats), initial=0))
    shifts = {
        "run": pa.array([run for run, _, _ in run_stats], pa.int64()),
        "shift": pa.array(
            [offset + 1 - first for (_, first, _), offset in zip(run_stats, offsets)],
            pa.int64(),
        ),
    }
    joined = staged.join(
        broadcast(staged.sparkSession.createDataFrame(pa.table(shifts))), "run"
    )
    return (
        joined.withColumn(output_col, expr("in_run + shift")).drop(
            "run", "in_run", "shift"
        ),
        offsets[-1],
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based rank by the unique sort key `order_by`, and return the result with its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.withColumns(
        {"run": spark_partition_id(), "in_run": monotonically_increasing_id()}
    )
    return assign_row_numbers(stage(indexed), output_col)


def find_unused_id_range(ids: DataFrame, count: int) -> int:
    """Return the first of `count` consecutive 64-bit ids absent from the single-column table `ids`.

    Prefers ids above the current maximum. Only the min and max of each of 65,536 equal ranges are collected.
    """
    ranges = (
        ids.toDF("id")
        .dropna()
        .groupBy(shiftright("id", 48))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    upper_bound = 2**63
    for _, min_id, max_id in sorted(ranges, reverse=True) or [(0, 0, 0)]:
        if max_id + max(count, 1) < upper_bound:
            return max_id + 1
        upper_bound = min_id
    if upper_bound - count <= -(2**63):
        raise ValueError(f"no {count} consecutive ids are left")
    return upper_bound - count


def slice_number_sql(rank: str, row_count: int, slice_count: int) -> str:
    """Return SQL for a rank's 0-based slice index when `row_count` rows are split into near-equal slices."""
    return f"int(({rank} * {slice_count} - 1) div {max(row_count, 1)}L)"


def with_window_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    split: bool,
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by the non-null `key` and ordered by the unique sort key `order_by`.

    Each mapping goes from an output column name to a SQL expression: `running` computes its cumulative sum, so
    `"1"` gives the row number; `totals` sums it over the key; `previous` and `following` compute its lag
    and lead.

    With `split`, a key does not have to fit in one task. Rows are range-partitioned into evenly sized runs,
    windows are evaluated per run, and values are carried across run boundaries using per-run aggregates.
    """
    running, totals, previous, following = (
        running or {},
        totals or {},
        previous or {},
        following or {},
    )
    order_sql = ", ".join(order_by)
    partition_sql = f"PARTITION BY {key}, run" if split else f"PARTITION BY {key}"
    window = f"{partition_sql} ORDER BY {order_sql}"
    frame_start = "ROWS BETWEEN UNBOUNDED PRECEDING AND"
    local_sql = {
        **{
            name: f"sum({sql}) OVER ({window} {frame_start} CURRENT ROW)"
            for name, sql in running.items()
        },
        **{
            name: f"sum({sql}) OVER ({window} {frame_start} UNBOUNDED FOLLOWING)"
            for name, sql in totals.items()
        },
        **{name: f"lag({sql}) OVER ({window})" for name, sql in previous.items()},
        **{name: f"lead({sql}) OVER ({window})" for name, sql in following.items()},
    }
    if not split:
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in local_sql.items())
        )

    runs = stage(
        df.repartitionByRange(key, *order_by).withColumn("run", spark_partition_id())
    )
    run_window = f"PARTITION BY {key} ORDER BY run"
    carry_sql = {
        **{
            name: f"sum(sum({sql})) OVER ({run_window} {frame_start} 1 PRECEDING)"
            for name, sql in running.items()
        },
        **{
            name: f"sum(sum({sql})) OVER (PARTITION BY {key}) - sum({sql})"
            for name, sql in totals.items()
        },
        **{
            name: f"lag(max_by({sql}, struct({order_sql}))) OVER ({run_window})"
            for name, sql in previous.items()
        },
        **{
            name: f"lead(min_by({sql}, struct({order_sql}))) OVER ({run_window})"
            for name, sql in following.items()
        },
    }
    carry_df = runs.groupBy(key, "run").agg(
        expr(f"count(*) OVER (PARTITION BY {key}) AS run_count"),
        *(expr(f"{sql} AS carried_{name}") for name, sql in carry_sql.items()),
    )
    global_sql = {
        **{
            name: f"{local_sql[name]} + coalesce(carried_{name}, 0)"
            for name in [*running, *totals]
        },
        **{
            name: f"if(lag(run) OVER ({window}) IS NULL, carried_{name}, {local_sql[name]})"
            for name in previous
        },
        **{
            name: f"if(lead(run) OVER ({window}) IS NULL, carried_{name}, {local_sql[name]})"
            for name in following
        },
    }
    joined = runs.join(carry_df.where("run_count > 1"), [key, "run"], "left")
    return joined.selectExpr(
        *df.columns, *(f"{sql} AS {name}" for name, sql in global_sql.items())
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*")
