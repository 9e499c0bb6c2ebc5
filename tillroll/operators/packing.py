"""Pack multiple short string columns into one to reduce shuffle size."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    is_valid_utf8,
    lit,
    split,
    struct,
    when,
)

from tillroll.schemas import quoted

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def apply_with_packed_strings(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Collection[str] = (),
) -> DataFrame:
    """Apply ``transform`` with all string columns except ``keys`` packed into one column.

    Packed rows are equal if and only if the original rows are. Strings that cannot round-trip,
    because they contain the separator, the null sentinel or invalid UTF-8, are carried unchanged
    in an array. Columns added by the transform come last.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    result = (
        _unpack_strings(transform(_pack_strings(df, string_columns)), string_columns)
        if len(string_columns) > 1
        else transform(df)
    )
    return result.select(*map(quoted, dict.fromkeys(df.columns + result.columns)))


def _pack_strings(df: DataFrame, string_columns: list[str]) -> DataFrame:
    values = [col(quoted(name)) for name in string_columns]
    content = col("_content")
    needs_fallback = (
        content.contains(_SEPARATOR)
        | content.contains(_NULL_SENTINEL)
        | ~is_valid_utf8(content)
    )
    concatenated = concat_ws(
        _SEPARATOR, *(coalesce(value, lit(_NULL_SENTINEL)) for value in values)
    )
    return (
        df.withColumn("_content", concat_ws(" ", *values))
        .withColumn("_odd_texts", when(needs_fallback, array(*values)))
        .withColumn("_texts", when(col("_odd_texts").isNull(), concatenated))
        .drop("_content", *string_columns)
    )


def _unpack_strings(packed: DataFrame, string_columns: list[str]) -> DataFrame:
    parts = col("_parts")
    fallback = col("_odd_texts")
    values = (
        when(fallback.isNotNull(), fallback[i])
        .when(parts[i] != _NULL_SENTINEL, parts[i])
        .alias(name)
        for i, name in enumerate(string_columns)
    )
    # Optimizer barrier: a pushed-down filter would pack and split again for each column reference.
    barrier = inline(array(struct(*values)))
    split_df = packed.withColumn("_parts", split("_texts", _SEPARATOR))
    return split_df.select("*", barrier).drop("_texts", "_odd_texts", "_parts")
