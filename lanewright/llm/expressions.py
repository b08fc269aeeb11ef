"""Array and string expressions that scale near-linearly with row length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    nvl,
    sequence,
    size,
    substring,
    transform,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Spark would recompute it inside a lambda."""
    return transform(F.array(value), fn)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan (a running sum by default) over non-negative integers.

    Each pass doubles the range that an element covers. Appending to an accumulator instead would
    copy the array once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_pass = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_pass), array, scan_step)

    return let(values.cast("array<int>"), scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract each span's text, given zero-based ``start`` and exclusive ``end`` in code points.

    The text is sliced in fixed-width UTF-32, so locating an offset does not require a scan.
    """

    def extract(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract(utf32, s)),
    )
