"""Column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    md5,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)


def text_or_empty(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(*values: Column) -> Column:
    """Hash the values into a 16-byte MD5 join key, treating nulls as empty strings."""
    parts = [coalesce(value.cast("string"), lit("")) for value in values]
    return unhex(md5(concat_ws("\0", *parts)))


def uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array, such as a running sum, with an associative ``combine``.

    Doubling the stride takes O(n log n) steps; appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        strides = transform(
            exponents, lambda exponent: F.pow(2.0, exponent).cast("int")
        )
        return aggregate(strides, array, scan_step)

    return let(values, scan)


def regex_union(patterns: Iterable[str]) -> str:
    """Build a regular expression that matches any of the patterns."""
    return f"(?:{'|'.join(patterns)})"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with existing ones, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from an expensive ``value`` expression, evaluating it only once."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )
