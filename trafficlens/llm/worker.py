"""What a Python worker keeps from one task to the next.

Spark hands a worker's process on to later tasks, also to those of other jobs.  A large lookup
table is worth keeping for the next task of its own job, but must not stay beside the tables
of the jobs that follow.  So a worker keeps one value at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The value that ``make`` gave for ``key``, as long as no other key was asked for since."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Drops what is kept; tasks with large tables of their own begin with this."""
    _kept.clear()
