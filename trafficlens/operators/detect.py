"""The windowed questions: traffic share, heavy hitters, deviation outliers, top-k.

Every question is asked of the active keys of one window.  Window scalars
(total, mean, deviation) come from a grouped aggregate joined back on the
window, which Spark broadcasts at run time when the per-window table is small;
no step gathers all keys of a window into one task, except top-k, whose
per-partition limit trims each window to ``k`` rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.volume import active_keys, window_stats

Z_DECIMALS = 9


def score_windows(volumes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``active_keys``, ``total_kb``, ``mean_kb``, ``sd_kb``, ``share`` and ``z``.

    ``share = v / S`` from the exact sums; ``z = |v - mean| / sd`` rounded to
    9 places, null when the population deviation is 0.
    """
    g = list(group_cols)
    vol = active_keys(volumes)
    stats = window_stats(vol, g).drop("total_units")
    scored = vol.join(stats, [*g, "window_start", "window_end"])
    return scored.withColumn("share", F.col("volume_kb") / F.col("total_kb")).withColumn(
        "z",
        F.round(
            F.abs(F.col("volume_kb") - F.col("mean_kb")) / F.nullif(F.col("sd_kb"), F.lit(0.0)),
            Z_DECIMALS,
        ),
    )


def traffic_share(volumes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each active key's share of the window's observed traffic; shares sum to 1."""
    return score_windows(volumes, group_cols)


def heavy_hitters(volumes: DataFrame, min_share: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Active keys whose share is strictly above ``min_share`` (a fraction in [0, 1])."""
    if not 0.0 <= float(min_share) <= 1.0:
        raise ValueError(f"min_share {min_share} is a fraction and must lie in [0, 1]")
    return score_windows(volumes, group_cols).where(F.col("share") > F.lit(float(min_share)))


def deviation_score(volumes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every active key with its ``z``; null when all volumes of the window are equal."""
    return score_windows(volumes, group_cols)


def outliers(volumes: DataFrame, x: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Active keys with ``z`` strictly above ``x``; loud and quiet keys alike."""
    return score_windows(volumes, group_cols).where(F.col("z") > F.lit(float(x)))


def top_k(volumes: DataFrame, k: float | int, group_cols: Sequence[str] = ()) -> DataFrame:
    """The ``int(k)`` largest active keys per window, with ``rank`` from 1.

    Ties go to the smaller key in code-point order, so ties never add rows.
    ``k`` is a literal so that Spark keeps only ``k`` rows per window in each
    partition before shuffling (``WindowGroupLimit``).
    """
    if k is None or float(k) < 0:
        raise ValueError(f"k must be at least 0, got {k}")
    limit = int(float(k))
    w = Window.partitionBy(*group_cols, "window_start").orderBy(
        F.col("volume_units").desc(), F.col("key").asc()
    )
    return (
        active_keys(volumes)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(limit))
    )
