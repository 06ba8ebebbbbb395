"""Reproducible sampling and train/test splits keyed by a portable hash.

Membership depends only on each row's key, never on partitioning or row order. An
exact-size draw takes the rows with the smallest (hash, key) pairs; the cut-off pair
is found by distributed rank selection, so no global sort or large ``limit`` funnels
rows through one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident, key_hash, key_hash32
from pyroframe.operators.quantiles import smallest_keys_cutoff


def smallest_hash_flag(df: DataFrame, key: str, k: int, seed: int = 42) -> Column:
    """A boolean column, true on the ``k`` rows with the smallest (hash, key)."""
    if k <= 0:
        return F.lit(False)
    keyed = df.select(key_hash32(F.col(ident(key)), seed).alias("_h"), F.col(ident(key)).alias("_k"))
    h, kk = smallest_keys_cutoff(keyed, "_h", "_k", k)
    hcol = key_hash32(F.col(ident(key)), seed)
    if kk is None:
        return hcol <= F.lit(h)
    return (hcol < F.lit(h)) | ((hcol == F.lit(h)) & (F.col(ident(key)) <= F.lit(kk)))


def sample_exact(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42,
                 rounding: str = "floor") -> DataFrame:
    """Exactly ``floor(n * fraction)`` rows (``rounding="half_even"`` rounds halves to
    even instead), those with the smallest (hash, key)."""
    n = df.count()
    raw = Fraction(str(fraction)) * n
    k = math.floor(raw) if rounding == "floor" else round(raw)
    return df.where(smallest_hash_flag(df, key, k, seed))


def split_exact(df: DataFrame, key: str, test_size: float = 0.1, seed: int = 42,
                n: int | None = None) -> DataFrame:
    """Adds ``split``: 'test' on the ``ceil(n * test_size)`` rows with the smallest
    (hash, key), 'train' on the rest."""
    n = df.count() if n is None else n
    k = math.ceil(Fraction(str(test_size)) * n)
    flag = smallest_hash_flag(df, key, k, seed)
    return df.withColumn("split", F.when(flag, "test").otherwise("train"))


def split_weighted(df: DataFrame, key: str, test_weight: float = 0.1, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' where the key hash is below ``test_weight``; sizes are
    approximate, membership fixed by the key."""
    return df.withColumn("split", F.when(key_hash(F.col(ident(key)), seed) < F.lit(test_weight), "test")
                         .otherwise("train"))


def class_by_mean(df: DataFrame, col: str, name: str = "class") -> DataFrame:
    """Adds ``class`` = 1 where the value is below the mean of the whole column, else 2
    (ties and missing values get 2). The mean is one aggregate, applied as a literal."""
    mean = df.agg(F.avg(F.col(ident(col)).cast("double"))).first()[0]
    if mean is None:
        return df.withColumn(name, F.lit(2))
    return df.withColumn(name, F.when(F.col(ident(col)).cast("double") < F.lit(mean), 1)
                         .otherwise(2).cast("int"))
