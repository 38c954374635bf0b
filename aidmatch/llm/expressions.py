"""Column expression helpers for operators implemented with native Spark SQL functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Normalizing to a single delimiter character avoids a regex split."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        "\t\n\x0b\x0c\r",
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan starting from 0, followed by the total: one element longer than the input.

    Appending to an array copies it, so the scan runs in blocks to stay cheap on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, number: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), number))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        def get_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _SCAN_BLOCK_SIZE - 1, F.size(items))
            )
            return F.transform(indices, lambda i: F.coalesce(F.get(items, i), F.lit(0)))

        return F.transform(
            F.sequence(F.lit(0), F.size(items), F.lit(_SCAN_BLOCK_SIZE)), get_block
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_prefixes(prefixes: Column) -> Column:
            return F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, prefixes[i]), 1, F.size(block)
                    ),
                )
            )

        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return let(scan(block_totals, F.lit(0)), scan_from_prefixes)

    return let(let(numbers, split_into_blocks), scan_blocks)
