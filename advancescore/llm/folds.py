"""Running folds over array columns, for arrays too long to copy at every step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside a function over an array."""
    return F.transform(F.array(value), use)[0]


def running(elements: Column, start: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column], state_type: str, emit_type: str) -> Column:
    """``emit(state, element)`` for every element, with the state that ``advance`` has made of all elements before it.

    Adding results to an array copies it, so one fold takes quadratic time.
    Here a first fold finds the state before each block of elements, and every
    block then has a short fold of its own.
    """
    none = F.array().cast(f"array<{emit_type}>")

    def states(blocks: Column) -> Column:
        def after(done: Column, block: Column) -> Column:
            return F.struct(F.aggregate(block, done["at"], advance).alias("at"), F.array_append(done["before"], done["at"]).alias("before"))

        first = F.struct(start.cast(state_type).alias("at"), F.array().cast(f"array<{state_type}>").alias("before"))
        return F.aggregate(blocks, first, after, lambda done: done["before"])

    def emitted(block: Column, before: Column) -> Column:
        def step(done: Column, element: Column) -> Column:
            result = emit(done["at"], element).cast(emit_type)
            return F.struct(advance(done["at"], element).alias("at"), F.array_append(done["out"], result).alias("out"))

        return F.aggregate(block, F.struct(before.alias("at"), none.alias("out")), step, lambda done: done["out"])

    def blocks_of(all_elements: Column) -> Column:
        begins = F.sequence(F.lit(0), F.size(all_elements) - 1, F.lit(BLOCK))
        return F.transform(begins, lambda begin: F.slice(all_elements, begin + 1, BLOCK))

    def whole(all_elements: Column) -> Column:
        cut = once(blocks_of(all_elements), lambda blocks: F.flatten(F.zip_with(blocks, states(blocks), emitted)))
        return F.when(F.size(all_elements) > 0, cut).otherwise(none)

    return once(elements, whole)
