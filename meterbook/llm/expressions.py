"""Column expressions for word-level text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``width`` items. Return an empty array if there are too few items."""
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: func(
            first, *[items[i + offset] for offset in range(1, width)]
        ),
    )


def joined(*words: Column) -> Column:
    return concat_ws(" ", *words)
