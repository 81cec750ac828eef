"""Column expressions for arrays and text spans. All of them run in the JVM, without Python UDFs.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Referencing it directly in a lambda evaluates it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    # Referencing the column twice prevents its upstream expression from being inlined into a Python UDF argument,
    # where Spark 4.1 cannot plan nested lambdas.
    return when(col(column).isNull(), "").otherwise(make_valid_utf8(column))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Runs log n passes, doubling the stride each time. Appending to an accumulator would copy it n times.
    """

    def scan_level(acc: Column, level: Column) -> Column:
        return let(
            F.pow(2, level).cast("int"),
            lambda stride: transform(
                acc,
                lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(
                    x
                ),
            ),
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(get_levels(array), array, scan_level))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, with the matched text in ``value``."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            matches, ends, lambda value, end: struct(end - length(value), end, value)
        )
        span_type = "array<struct<start: int, end: int, value: string>>"
        return when(size(matches) > 0, spans.cast(span_type)).otherwise(
            F.array().cast(span_type)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        total = acc.total + max_end - greatest(acc.reach, span.start)
        return struct(total.alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        _sort_spans(spans), struct(zero.alias("total"), zero.alias("reach")), add_span
    ).total


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``, merging overlapping or adjacent spans."""

    def rewrite(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(parts.characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(parts.reaches, i - 1), lit(0))
            return when(
                (i == 0) | (span.start > prev_end),
                concat(slice_text(prev_end, span.start), lit(replacement)),
            )

        suffix = slice_text(element_at(parts.reaches, -1), size(parts.characters))
        return concat(array_join(transform(parts.spans, build_segment), ""), suffix)

    ordered = _sort_spans(spans)
    parts = struct(
        split(text, "").alias("characters"),
        ordered.alias("spans"),
        prefix_scan(ordered.end, greatest).alias("reaches"),
    )
    return when(size(spans) > 0, let(parts, rewrite)).otherwise(text)


def _sort_spans(spans: Column) -> Column:
    return sort_array(
        transform(
            spans, lambda span: struct(span.start.alias("start"), span.end.alias("end"))
        )
    )
