"""Selective joins, where few rows of a large table match but the lookup table is too large to broadcast.

A Bloom filter of the lookup keys is broadcast instead, so that non-matching rows are identified before the shuffle.
The filter has at most `_FILTER_WORDS` rows. If it saturates, more rows are shuffled but the result is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from waymesh.functions.frames import estimated_bytes, union_all
from waymesh.operators.skew import HotKeys, salted_join

_FILTER_WORDS = 1 << 19


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows matching `keys` on its columns, plus Bloom filter false positives. `left_anti` returns the rest."""
    common_types = keys.union(df.select(keys.columns)).dtypes
    key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in common_types)})"
    word_idx = f"pmod({key_hash}, {_FILTER_WORDS})"
    bits = [f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52)]
    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bits)
    bloom_filter = keys.groupBy(expr(f"{word_idx} AS sieve_word")).agg(
        expr(f"bit_or({mask}) AS sieve_bits")
    )
    might_contain = " AND ".join(
        [
            f"sieve_word = {word_idx}",
            *(f"getbit(sieve_bits, {bit}) = 1" for bit in bits),
        ]
    )
    return df.join(broadcast(bloom_filter), expr(might_contain), how)


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    skewed_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run a `salted_join` that shuffles only the rows that might match. Both sides may be read multiple times."""
    if estimated_bytes(lookup) <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return salted_join(df, lookup, on, skewed_keys, how)
    joined = salted_join(
        prefilter_by_keys(df, lookup.select(on)), lookup, on, skewed_keys, how
    )
    return (
        joined
        if how in ("inner", "left_semi")
        else union_all(joined, prefilter_by_keys(df, lookup.select(on), "left_anti"))
    )
