"""Binned counts behind a pairwise scatter grid coloured by cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident
from pyroframe.operators.gram import column_means

GRID_SCHEMA = "feature_x string, feature_y string, bin_x int, bin_y int, cluster int, count long"


PAIRS_AT_ONCE = 500  # of columns, whose counts a partition gives out together


def pair_grid(df: DataFrame, cols: list[str], cluster: str, bins: int = 20) -> DataFrame:
    """``feature_x, feature_y, bin_x, bin_y, cluster, count`` for every pair of columns
    i < j, with equal-width bins over each column's [min, max] (the maximum falls in
    the last bin).

    Each partition bins its rows with NumPy into one array of counts and gives out the
    occupied cells once, at its end; a grouped sum merges the partitions. Clusters are
    numbered from 0; rows without one are left out. Output size is
    bounded by pairs x bins^2 x clusters, never by rows.
    """
    _, lows, highs, _ = column_means(df, cols)
    p = len(cols)
    lo = np.array([0.0 if v is None else v for v in lows])
    hi = np.array([0.0 if v is None else v for v in highs])
    width = np.where(hi > lo, (hi - lo) / bins, 1.0)
    iu, ju = np.triu_indices(p, k=1)
    names = np.array(cols, dtype=object)
    base = df.select(F.col(ident(cluster)).cast("int").alias("_k"),
                     *[F.col(ident(c)).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    fcols = [f"_c{i}" for i in range(p)]

    def count_cells(batches):
        total = np.zeros((len(iu), bins * bins, 0), dtype=np.int64)
        for pdf in batches:
            pdf = pdf[pdf["_k"].notna()]
            if not len(pdf):
                continue
            x, k = pdf[fcols].to_numpy(dtype=float), pdf["_k"].to_numpy(dtype=np.int64)
            present = ~np.isnan(x)
            b = np.clip(np.floor((np.where(present, x, lo) - lo) / width), 0, bins - 1).astype(np.int64)
            nk = max(total.shape[2], int(k.max()) + 1)
            total = np.pad(total, ((0, 0), (0, 0), (0, nk - total.shape[2])))
            for pair, (a, c) in enumerate(zip(iu, ju)):
                m = present[:, a] & present[:, c]
                code = (b[m, a] * bins + b[m, c]) * nk + k[m]
                total[pair] += np.bincount(code, minlength=bins * bins * nk).reshape(-1, nk)
        for first in range(0, len(iu), PAIRS_AT_ONCE):
            pair, cell, k = np.nonzero(total[first:first + PAIRS_AT_ONCE])
            if len(pair):
                yield pd.DataFrame({
                    "feature_x": names[iu[first + pair]], "feature_y": names[ju[first + pair]],
                    "bin_x": (cell // bins).astype("int32"), "bin_y": (cell % bins).astype("int32"),
                    "cluster": k.astype("int32"), "count": total[first + pair, cell, k]})

    return (base.mapInPandas(count_cells, GRID_SCHEMA)
            .groupBy("feature_x", "feature_y", "bin_x", "bin_y", "cluster")
            .agg(F.sum("count").alias("count")))
