"""Column helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that a lambda function refers to is otherwise computed anew for every
    element, since the optimizer may move it into the lambda.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Arrays are built and texts cut in blocks of so many elements, since each step copies what it adds to.
BLOCK = 256


def blocks(values: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` elements; ``values`` should be bound."""
    last = F.greatest(F.size(values) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), lambda at: F.slice(values, at + 1, F.lit(BLOCK)))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each element of ``values``, from left to right; ``step`` takes a state and an element."""
    none = F.filter(F.array(start), lambda _: F.lit(False))
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def within(at: Column, block: Column) -> Column:
        return F.aggregate(block, state(at, none), lambda so_far, value: bound(
            step(so_far["at"], value), lambda new: state(new, F.concat(so_far["out"], F.array(new)))))

    nothing = F.filter(F.array(none), lambda _: F.lit(False))
    return bound(values, lambda own: F.aggregate(
        blocks(own), state(start, nothing),
        lambda so_far, block: bound(within(so_far["at"], block), lambda done: state(
            done["at"], F.concat(so_far["out"], F.array(done["out"])))),
        lambda done: F.flatten(done["out"])))
