"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskward.runtime.parallel import shuffle_partition_count
from riskward.runtime.scratch import materialize_to_parquet
from riskward.runtime.small import fits_broadcast

# A key with more rows than half an average partition, clamped to these bounds, is salted into buckets of that size.
HOT_KEY_ROWS = (10_000, 5_000_000)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other, as they do in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left join to ``lookup_df``, which has one row per key. It is read twice, so it should be cheap to compute.

    Broadcast the lookup table if it is small enough; otherwise fall back to ``salted_lookup_join``.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, "left")
    return salted_lookup_join(df, lookup_df, keys, id_col)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Perform a shuffle join, salting hot keys by a hash of ``id_col`` and replicating their lookup rows per salt."""
    half_partition = df.count() // (2 * shuffle_partition_count(df.sparkSession))
    num_buckets = ceil(
        count("*") / min(max(half_partition, HOT_KEY_ROWS[0]), HOT_KEY_ROWS[1])
    ).alias("_parts")
    hot_keys = materialize_to_parquet(
        df.groupBy(*keys).agg(num_buckets).filter("_parts > 1")
    )
    hot_keys = broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys
    num_salts = coalesce("_parts", lit(1))
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(id_col), num_salts)
    )
    replicated = null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"], "left"
    ).drop("_salt")
