"""Windowed volume: the base of every windowed question.

Sliding windows are built from panes.  Rows are first summed per slide-sized
pane and key (a partial and final hash aggregate, so a hot key is combined on
the map side before any shuffle).  Each pane then enters the windows of its
key at ``pane - size + slide`` and leaves them at ``pane + slide``; running
sums over these enter/leave events, ordered by time within each key, give
stretches of window starts that share one sum, and each stretch is expanded
into its windows.  Nothing is aggregated after the expansion, and the sort
per key holds two events per pane, bounded by the time span, not by rows.
Sizes are summed as decimals: exact in any order, and wide enough for any number of
the largest sizes that parsing accepts.  They become doubles only in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefn import MICROS, floor_micros, micros


def size_units(size: Column | str) -> Column:
    """A size as the exact decimal that sums are made of."""
    return (F.col(size) if isinstance(size, str) else size).cast("decimal(18,6)")


def units_to_kb(units: Column | str) -> Column:
    return (F.col(units) if isinstance(units, str) else units).cast("double")


def check_window(size_s: int, slide_s: int) -> None:
    if size_s < 1 or slide_s < 1 or size_s % slide_s:
        raise ValueError(
            f"window of {size_s} s sliding by {slide_s} s: both must be at least 1 "
            "and the slide must divide the window"
        )


def _seconds(value: int | str) -> Column:
    if isinstance(value, int):
        return F.lit(value * MICROS)
    return F.col(value).cast("bigint") * F.lit(MICROS)


def windowed_volume(
    keyed: DataFrame,
    size_s: int | str,
    slide_s: int | str,
    group_cols: Sequence[str] = (),
    *,
    active_only: bool = True,
    time_col: str = "ts",
    measure: str = "size_kb",
    count_col: str | None = None,
    ends_after: str | None = None,
) -> DataFrame:
    """Sum ``measure`` per key over windows of ``size_s`` sliding by ``slide_s``.

    ``size_s`` and ``slide_s`` are seconds, either literals or the names of
    integer columns that are part of ``group_cols`` (one window shape per
    group, as when many rules are answered at once).  ``measure`` is a
    DECIMAL(18,6) size, or with ``count_col`` given, pre-summed sizes
    (``vol``) and packet counts from :func:`second_panes`.  Rows with a null
    key or measure are ignored.  Output: ``group_cols``, ``window_start``,
    ``window_end``, ``key``, ``volume_units`` (the exact sum), ``volume_kb``
    (double) and ``packets``.  With ``active_only`` only keys whose sum is
    above 0 are kept (the activity filter, applied after the sum).  A row counts
    only in windows that end after its ``ends_after`` (micros), where that is given
    and not null.
    """
    literal = isinstance(size_s, int) and isinstance(slide_s, int)
    if literal:
        check_window(size_s, slide_s)
    g = list(group_cols)
    size_us, slide_us = _seconds(size_s), _seconds(slide_s)
    counted = F.col(count_col) if count_col else F.lit(1)
    units = F.col(measure) if count_col else size_units(measure)
    rows = keyed.where(F.col("key").isNotNull() & F.col(measure).isNotNull())
    pane = floor_micros(micros(time_col), slide_us)
    first = pane - size_us + slide_us
    if ends_after:
        first = F.greatest(first, floor_micros(F.col(ends_after) - size_us, slide_us) + slide_us)
        rows = rows.where(first <= pane)
    panes = rows.groupBy(*g, "key", pane.alias("pane_us"), *([first.alias("first_us")] if ends_after else [])).agg(
        F.sum(units).alias("vol"), F.sum(counted).cast("bigint").alias("packets")
    )
    if literal and size_s == slide_s and not ends_after:
        wins = panes.withColumnRenamed("pane_us", "ws_us")
    else:
        wins = _slide(panes, g, size_us, slide_us)
    out = wins.select(
        *g,
        F.timestamp_micros(F.col("ws_us")).alias("window_start"),
        F.timestamp_micros(F.col("ws_us") + size_us).alias("window_end"),
        "key",
        F.col("vol").alias("volume_units"),
        units_to_kb("vol").alias("volume_kb"),
        "packets",
    )
    return active_keys(out) if active_only else out


def _slide(panes: DataFrame, g: list[str], size_us: Column, slide_us: Column) -> DataFrame:
    """Window sums per key from slide-aligned panes, via enter/leave events."""
    pane = F.col("pane_us")
    first = F.col("first_us") if "first_us" in panes.columns else pane - size_us + slide_us
    events = panes.select(
        *g,
        "key",
        F.explode(
            F.array(
                F.struct(
                    first.alias("t"),
                    F.col("vol").alias("dv"),
                    F.col("packets").alias("dn"),
                    F.lit(1).alias("dc"),
                ),
                F.struct(
                    (pane + slide_us).alias("t"),
                    (-F.col("vol")).alias("dv"),
                    (-F.col("packets")).alias("dn"),
                    F.lit(-1).alias("dc"),
                ),
            )
        ).alias("e"),
    ).select(*g, "key", "e.*")
    order = Window.partitionBy(*g, "key").orderBy("t")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = events.select(
        *g,
        "key",
        "t",
        F.lead("t").over(order).alias("next_t"),
        F.sum("dv").over(upto).alias("vol"),
        F.sum("dn").over(upto).alias("packets"),
        F.sum("dc").over(upto).alias("panes"),
    ).where((F.col("panes") > 0) & (F.col("next_t") > F.col("t")))
    return stretches.select(
        *g,
        "key",
        F.explode(F.sequence(F.col("t"), F.col("next_t") - slide_us, slide_us)).alias("ws_us"),
        "vol",
        "packets",
    )


def active_keys(volumes: DataFrame) -> DataFrame:
    """Keep keys whose window sum is above 0 (a HAVING on the window sum)."""
    return volumes.where(F.col("volume_units") > 0)


def second_panes(stacked: DataFrame, group_cols: Sequence[str] = ("dimension",)) -> DataFrame:
    """Exact KB per whole second and key: ``(group_cols, key, ts, first_ts, vol, packets)``.

    ``ts`` is the second's start, ``first_ts`` the time of its first packet.

    Every window of whole seconds can be rebuilt from these panes, so many
    window shapes can share one pass over the packets.
    """
    g = list(group_cols)
    return (
        stacked.where(F.col("key").isNotNull() & F.col("size_kb").isNotNull())
        .groupBy(*g, "key", floor_micros(micros("ts"), MICROS).alias("sec_us"))
        .agg(F.sum(size_units("size_kb")).alias("vol"), F.count("*").alias("packets"), F.min("ts").alias("first_ts"))
        .select(*g, "key", F.timestamp_micros(F.col("sec_us")).alias("ts"), "first_ts", "vol", "packets")
    )


def window_totals(volumes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Active-key count and exact total volume per window; an empty window has no row."""
    return (
        active_keys(volumes)
        .groupBy(*group_cols, "window_start", "window_end")
        .agg(F.count("*").alias("active_keys"), F.sum("volume_units").alias("total_units"))
        .withColumn("total_kb", units_to_kb("total_units"))
    )


def window_stats(volumes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count, total, mean and population deviation of the active key volumes of
    each window (across key sums, not across packets).

    A grouped aggregate with map-side combining, so a window with very many
    keys is never gathered into one task.
    """
    return (
        active_keys(volumes)
        .groupBy(*group_cols, "window_start", "window_end")
        .agg(
            F.count("*").alias("active_keys"),
            F.sum("volume_units").alias("total_units"),
            F.stddev_pop("volume_kb").alias("sd_kb"),
        )
        .withColumn("total_kb", units_to_kb("total_units"))
        .withColumn("mean_kb", F.col("total_kb") / F.col("active_keys"))
    )


def throughput(packets: DataFrame, interval_s: int = 1, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows and exact KB per aligned interval, and MB/s as ``KB / seconds / 1024``.

    Every row counts toward ``packets``; null sizes add nothing to ``kb``.
    """
    if interval_s < 1:
        raise ValueError("interval must be at least 1 s")
    start = floor_micros(micros("ts"), interval_s * MICROS)
    return (
        packets.groupBy(*group_cols, start.alias("start_us"))
        .agg(F.count("*").alias("packets"), F.sum("size_kb").alias("kb_exact"))
        .select(
            *group_cols,
            F.timestamp_micros(F.col("start_us")).alias("interval_start"),
            F.timestamp_micros(F.col("start_us") + F.lit(interval_s * MICROS)).alias("interval_end"),
            "packets",
            F.coalesce(F.col("kb_exact").cast("double"), F.lit(0.0)).alias("kb"),
        )
        .withColumn("mb_per_s", F.col("kb") / F.lit(float(interval_s)) / F.lit(1024.0))
    )
