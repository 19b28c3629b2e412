"""Shared pieces of the reference SQL (DuckDB dialect).

Times are handled as epoch microseconds so that window alignment is exact and
independent of the SQL session's time zone; ``make_timestamp(us)`` turns them
back into UTC timestamps.
"""

from __future__ import annotations

US = 1_000_000


def volume_cte(key: str, size_s: int, slide_s: int, name: str = "vol") -> str:
    """CTE ``name(ws, key, v, n)``: exact window sums of size_kb per key, all keys."""
    size, slide = size_s * US, slide_s * US
    return f"""{name} AS (
  SELECT (us - ((us % {slide}) + {slide}) % {slide}) - i * {slide} AS ws, key,
         sum(size_kb) AS v, count(*) AS n
  FROM (SELECT epoch_us(ts) AS us, {key} AS key, size_kb FROM packet_log
        WHERE {key} IS NOT NULL AND size_kb IS NOT NULL) AS p,
       range({size // slide}) AS r(i)
  GROUP BY 1, 2)"""


def scored_cte(size_s: int, source: str = "vol", name: str = "scored", extra: str = "") -> str:
    """CTE ``name``: active keys of ``source`` with share, mean, deviation, z
    and rank, per window (and per ``extra`` columns, when given)."""
    size = size_s * US
    part = f"{extra}, ws" if extra else "ws"
    return f"""{name} AS (
  SELECT {part}, ws + {size} AS we, key, v,
         v::DOUBLE AS volume_kb,
         count(*) OVER w AS n_keys,
         (sum(v) OVER w)::DOUBLE AS total_kb,
         (sum(v) OVER w)::DOUBLE / count(*) OVER w AS mean_kb,
         stddev_pop(v::DOUBLE) OVER w AS sd_kb,
         v::DOUBLE / (sum(v) OVER w)::DOUBLE AS share,
         round(abs(v::DOUBLE - (sum(v) OVER w)::DOUBLE / count(*) OVER w)
               / nullif(stddev_pop(v::DOUBLE) OVER w, 0), 9) AS z,
         row_number() OVER (PARTITION BY {part} ORDER BY v DESC, key) AS rank
  FROM {source} WHERE v > 0
  WINDOW w AS (PARTITION BY {part}))"""
