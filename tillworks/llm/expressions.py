"""Helpers for operators implemented purely with native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    floor,
    get,
    lit,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
    zeroifnull,
)

_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how often `body` references it.

    Spark does not eliminate common subexpressions inside the lambda of a higher-order function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def iterate_while(
    state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    most: Column,
) -> Column:
    """Apply `step` to the state while `condition` holds, giving up after at least `most` steps.

    `aggregate` cannot exit early and copies its state on every step. Steps therefore run in blocks
    of doubling size, so a finished state skips each remaining block entirely.
    """

    def guard(
        merge: Callable[[Column, Column], Column],
    ) -> Callable[[Column, Column], Column]:
        return lambda acc, x: when(condition(acc), merge(acc, x)).otherwise(acc)

    def run_block(initial: Column, size: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), size), initial, guard(lambda acc, _: step(acc))
        )

    return aggregate(let(most + 1, _powers_of_two_below), state, guard(run_block))


def _powers_of_two_below(limit: Column) -> Column:
    return F.filter(lit([1 << bit for bit in range(31)]), lambda power: power < limit)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array of longs, in log n passes of doubling stride."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return let(
        numbers,
        lambda arr: aggregate(_powers_of_two_below(F.size(arr)), arr, add_shifted),
    )


def split_text_blocks(text: Column) -> Column:
    """Split a text into fixed-size blocks for use with `substring_from_blocks`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in [`start`, `end`) of a text split by `split_text_blocks`.

    `substring` scans from the first character on every call, so using it to extract many substrings
    of one text is quadratic in the text's length.
    """
    first_block, last_block = (
        floor(pos / _BLOCK_CHARS).cast("int") for pos in (start, end)
    )
    covering_blocks = transform(
        sequence(first_block, last_block), lambda i: get(blocks, i)
    )
    return substring(
        array_join(covering_blocks, ""), start % _BLOCK_CHARS + 1, end - start
    )
