"""Hot key detection and salted joins for keys with too many rows for one task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here one side
is usually an aggregate, so hot keys are salted explicitly.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waymesh.functions.frames import estimated_bytes
from waymesh.session import hot_key_rows, shuffle_partitions
from waymesh.sources.files import Files
from waymesh.sources.scratch import stage

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_ROW = 40
_SKEW_TOLERANCE = 4
_SALTS_PER_TASK = 4
_MAX_LITERAL_KEYS = 1000
_SMALL_BYTES_PER_CORE = range(32 << 10, 4 << 20)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input has too few splits to use them all.

    A large table already has enough splits and is left unshuffled; a tiny one is not worth the shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) // cores in _SMALL_BYTES_PER_CORE
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, each with a salt count scaled to its row count. Falsy if there are none.

    Small sets are held in `listed`, grouped by salt count, and inlined as literals in the query plan. Larger sets
    are joined from a `table` with `hot_key` and `hot_salts` columns.
    """

    listed: dict[int, list] = field(default_factory=dict)
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.listed) or self.table is not None

    def with_salts(
        self, df: DataFrame, key: Column, output_column: str = "salts"
    ) -> DataFrame:
        """Add a column with the salt count for each row's `key`, which is 1 for keys that are not hot."""
        if self.table is None:
            cases = (
                when(key.isin(values), salt_count)
                for salt_count, values in self.listed.items()
            )
            return df.withColumn(output_column, coalesce(*cases, lit(1)))
        joined = df.withColumn("hot_key", key).join(self.table, "hot_key", "left")
        return joined.select(
            *df.columns, coalesce("hot_salts", lit(1)).alias(output_column)
        )


def _is_small(df: DataFrame, threshold: int) -> bool:
    """Return whether `df` fits in one task. Skewed columns compress well, so file row counts are also checked."""
    if estimated_bytes(df) >= threshold * _BYTES_PER_ROW:
        return False
    paths = list(map(unquote, df.inputFiles()))
    if not all(path.endswith(".parquet") for path in paths):
        return False
    return (
        not paths
        or sum(map(Files(df.sparkSession).parquet_rows, paths))
        <= _SKEW_TOLERANCE * threshold
    )


def hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> HotKeys:
    """Find the values of `key` with more than approximately `threshold` rows.

    Detection is based on a sample and affects only the query plan, never the result. `df` should be a stored
    table or cheap to derive from one.
    """
    threshold = threshold or hot_key_rows(df.sparkSession)
    keys = df.select(col(key).alias("hot_key"))
    if _is_small(keys, threshold):
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    task_count = f"least(pow(2, ceil(log2(count / {threshold * fraction}D))), {shuffle_partitions(df.sparkSession)})"
    key_counts = (
        keys.sample(fraction, seed=1)
        .dropna()
        .groupBy("hot_key")
        .count()
        .where(f"count > {threshold * fraction}")
    )
    hot_keys_df = key_counts.selectExpr(
        "hot_key", f"int({_SALTS_PER_TASK} * {task_count}) AS hot_salts"
    )
    collected_keys = (
        hot_keys_df.orderBy("hot_salts").limit(_MAX_LITERAL_KEYS + 1).collect()
    )
    if len(collected_keys) > _MAX_LITERAL_KEYS:
        return HotKeys(table=stage(hot_keys_df))
    keys_by_salt_count = defaultdict(list)
    for value, salt_count in collected_keys:
        keys_by_salt_count[salt_count].append(value)
    return HotKeys(dict(keys_by_salt_count))


def _deterministic_salt(df: DataFrame, salt_count_column: str) -> Column:
    """Derive the salt from a hash of the row, so that a retried task assigns the same salt."""
    return pmod(
        F.hash(*(name for name, dtype in df.dtypes if "map<" not in dtype)),
        salt_count_column,
    )


def _explode_salts(salt_count_column: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_column) - 1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    skewed_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys to spread their rows across partitions.

    Matching rows in `lookup` are replicated for each salt. `how` is `inner`, `left`, `left_semi` or
    `left_anti`. Hot keys are detected in `df`, unless `skewed_keys` provides those of the first join column.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_expr = xxhash64(*join_keys) if skewed_keys is None else col(join_keys[0])
    skewed_keys = (
        hot_keys(df.select(key_expr.alias("key")), "key")
        if skewed_keys is None
        else skewed_keys
    )
    if not skewed_keys:
        return df.join(lookup, join_keys, how)
    salted = (
        skewed_keys.with_salts(df, key_expr)
        .withColumn("salt", _deterministic_salt(df, "salts"))
        .drop("salts")
    )
    replicated = (
        skewed_keys.with_salts(lookup, key_expr)
        .withColumn("salt", _explode_salts("salts"))
        .drop("salts")
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, threshold: int | None = None
) -> DataFrame:
    """Inner join two tables whose join key may be skewed on either or both sides.

    The row pairs of a hot key are distributed across all combinations of left and right salts.
    """
    sides, salt_columns = [left, right], []
    for salted_side_idx, skewed_keys in enumerate(
        [hot_keys(side, key, threshold) for side in sides]
    ):
        if skewed_keys:
            salt_columns.append(f"salt_{salted_side_idx}")
            sides = [
                skewed_keys.with_salts(side, col(key))
                .withColumn(
                    salt_columns[-1],
                    (
                        _deterministic_salt(side, "salts")
                        if side_idx == salted_side_idx
                        else _explode_salts("salts")
                    ),
                )
                .drop("salts")
                for side_idx, side in enumerate(sides)
            ]
    return sides[0].join(sides[1], [key, *salt_columns]).drop(*salt_columns)
