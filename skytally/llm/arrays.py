"""Array column expressions that scale to texts with very many words, lines or matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A plain column used in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column, sql_type: str = "bigint") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(numbers, F.lit(0).cast(sql_type), lambda acc, x: acc + x)


def _prefix_sums_from(start: Column, numbers: Column) -> Column:
    return F.aggregate(
        numbers,
        F.array(start),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array. Works in blocks because each append copies the array."""

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        running_totals = _prefix_sums_from(
            F.lit(0).cast("bigint"), F.transform(blocks, lambda block: total(block))
        )
        offsets = F.slice(running_totals, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    _prefix_sums_from(offset, block), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def part_end_offsets(gaps: Column, parts: Column) -> Column:
    """Return each part's end offset, in code points, in the text gaps[0] + parts[0] + gaps[1] + parts[1] + ..."""
    preceding_gaps = F.slice(gaps, 1, F.size(parts))
    return prefix_sums(
        F.zip_with(
            preceding_gaps, parts, lambda gap, part: F.length(gap) + F.length(part)
        )
    )
