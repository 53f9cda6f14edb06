"""Column profiles, schema narrowing and value samples.

Each column is profiled on its own, in its own type, and all columns in one job: a column's
branch reads only that column from the files. For exact distinct counts, a column's values
are counted by value, with most of the counting done before the shuffle; range, NULLs and
distinct count all follow from those counts, and a very common value costs one row per task.
The approximate profile shuffles no values: each task keeps a HyperLogLog sketch, and
sketches merge in two levels (by bucket of input partitions, then all), so no task merges
more than a bounded number of them however many input tasks there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

# Text columns whose distinct values are fewer than this share of the rows are
# low-cardinality (candidates for dictionary encoding).
LOW_CARDINALITY_RATIO = 0.5
# Relative standard deviation of the approximate distinct counts: about 2% of runs
# stray beyond 2%, and virtually none beyond 5%.
APPROX_RSD = 0.01
# Buckets of input partitions whose sketches are merged first, before the per-column merge.
SKETCH_BUCKETS = 256
# Columns of these types are compared as text.
_COMPOUND = (ArrayType, MapType, StructType, BinaryType, VariantType)

PROFILE_FIELDS = ("column_name", "data_type", "n_rows", "n_null", "min_value", "max_value")


def _sketch_size(rsd: float) -> int:
    """The HyperLogLog register count exponent whose standard error is at most ``rsd``."""
    if rsd <= 0:
        raise ValueError("rsd must be positive")
    return min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2))))


def _exact_stats(values: DataFrame) -> DataFrame:
    """One row on the column ``value``: everything follows from its distinct values and their counts."""
    counted = values.groupBy("value").agg(F.count("*").alias("n"))
    return counted.agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("value").alias("n_distinct"))


def _approx_stats(values: DataFrame, rsd: float) -> DataFrame:
    """The same with a sketch instead of the values, merged by bucket of input partitions first."""
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    merged = values.withColumn("bucket", F.spark_partition_id() % SKETCH_BUCKETS).groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("low"), F.max("value").alias("high"), F.hll_sketch_agg(hashed, _sketch_size(rsd)).alias("sketch"))
    return merged.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))


def _profile(df: DataFrame, stats_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stats of every column, in the table's order. An empty table gives a row per column too."""
    rows = []
    for position, f in enumerate(df.schema.fields):
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, _COMPOUND):
            value = value.cast("string")
        n_rows, n_distinct = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_rows", "n_distinct"))
        low = (n_distinct < LOW_CARDINALITY_RATIO * n_rows) if isinstance(f.dataType, StringType) else F.lit(False)
        rows.append(stats_of(df.select(value.alias("value"))).select(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), n_rows.alias("n_rows"),
            F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"), F.col("low").cast("string").alias("min_value"),
            F.col("high").cast("string").alias("max_value"), n_distinct.alias("n_distinct"), low.alias("low_cardinality"),
            F.lit(position).alias("position")))
    if not rows:
        return df.sparkSession.createDataFrame([], ", ".join(PROFILE_FIELDS).replace(",", " string,") + " string, n_distinct long, low_cardinality boolean")
    return reduce(DataFrame.unionAll, rows).orderBy("position").drop("position")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULLs, min and max as text, exact distinct count
    and whether a text column is low-cardinality."""
    return _profile(df, _exact_stats)


def column_profile_approx(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """As :func:`column_profile`, but distinct counts are HyperLogLog estimates
    (``distinct_approx``) with relative standard error at most ``rsd``; every other
    figure is exact."""
    return (_profile(df, lambda values: _approx_stats(values, rsd))
            .select(*PROFILE_FIELDS, F.col("n_distinct").alias("distinct_approx")))


_SIGNED = ((ByteType(), -(2 ** 7), 2 ** 7 - 1), (ShortType(), -(2 ** 15), 2 ** 15 - 1),
           (IntegerType(), -(2 ** 31), 2 ** 31 - 1), (LongType(), -(2 ** 63), 2 ** 63 - 1))


def narrowest_integer(lo: int | None, hi: int | None):
    """The smallest signed integer type holding ``[lo, hi]`` (bounds inclusive)."""
    if lo is None or hi is None:
        return None
    for dtype, tlo, thi in _SIGNED:
        if tlo <= lo and hi <= thi:
            return dtype
    return LongType()


def narrow_schema(df: DataFrame, lossy_floats: bool = False) -> DataFrame:
    """Cast each integer column to the smallest signed type holding its range.

    One aggregate pass finds the ranges. Doubles become floats only with
    ``lossy_floats``. All-NULL columns keep their type.
    """
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
    if not ints:
        ranges = {}
    else:
        row = df.agg(*[a for n in ints for a in (F.min(F.col(f"`{n}`")).alias(f"lo_{n}"),
                                                  F.max(F.col(f"`{n}`")).alias(f"hi_{n}"))]).first()
        ranges = {n: (row[f"lo_{n}"], row[f"hi_{n}"]) for n in ints}
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in ranges:
            target = narrowest_integer(*ranges[f.name])
            cols.append(c.cast(target).alias(f.name) if target is not None else c)
        elif lossy_floats and isinstance(f.dataType, DoubleType):
            cols.append(c.cast(FloatType()).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def sample_values(df: DataFrame, column: str, order_by: str, n: int = 5,
                  keep_columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` non-NULL values of ``column`` in ``order_by`` order.

    Planned as a bounded top-n (no full sort); ordering on a key makes it repeatable.
    """
    keep = keep_columns or [order_by, column]
    return df.where(F.col(column).isNotNull()).select(*keep).orderBy(order_by).limit(n)
