"""Column expressions for arrays of spans, which are structs with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-32 allows constant-time indexing by code point. Decoding strips one leading byte-order mark.
_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array's inclusive prefix scan by recursive doubling. Appending element by element would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by ``start``."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(sorted_spans, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans,
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def total_span_length(disjoint_spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        disjoint_spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, disjoint_spans: Column, replacement: str) -> Column:
    """Replace each span in the text. Spans must be sorted and non-overlapping, and use code point offsets."""

    def extract_gaps(encoded: Column, spans: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH_ENCODING
            )

        length = F.shiftright(F.length(encoded), 2)
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], length),
            decode_range,
        )

    gaps = let(
        F.encode(text, _FIXED_WIDTH_ENCODING),
        lambda encoded: let(disjoint_spans, lambda spans: extract_gaps(encoded, spans)),
    )
    return F.array_join(gaps, replacement)
