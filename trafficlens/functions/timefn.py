"""Epoch-aligned time arithmetic on microsecond integers.

Windows are ``[start, start + size)`` with ``start`` a multiple of the slide
since 1970-01-01 00:00:00 UTC.  Working on ``unix_micros`` integers keeps the
arithmetic exact and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_micros(us: Column, step_us: int | Column) -> Column:
    """Largest multiple of ``step_us`` at or below ``us`` (correct before 1970 too)."""
    step = F.lit(step_us) if isinstance(step_us, int) else step_us
    return us - F.pmod(us, step)


def floor_ts(ts: Column | str, step_s: int) -> Column:
    """The start of the ``step_s``-second interval holding ``ts``, as a timestamp."""
    return F.timestamp_micros(floor_micros(micros(ts), step_s * MICROS))


def window_starts(pane_us: Column, size_us: int | Column, slide_us: int | Column) -> Column:
    """All window starts (micros) whose window ``[w, w + size)`` holds the pane
    starting at ``pane_us``; the pane is aligned to the slide, which divides size."""
    size = F.lit(size_us) if isinstance(size_us, int) else size_us
    slide = F.lit(slide_us) if isinstance(slide_us, int) else slide_us
    return F.sequence(pane_us - size + slide, pane_us, slide)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS))
