"""Column expressions for normalizing headers and labels and parsing numeric strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    greatest,
    initcap,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

from tillroll.rules import DEFAULT_RULES, CleaningRules

_HEADER_SEPARATORS = " -"
_HEADER_REMOVED_CHARS = "()"
_HEADER_TRANSLATION = str.maketrans(_HEADER_SEPARATORS, "__", _HEADER_REMOVED_CHARS)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Capture groups: integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"


def clean_column_name(name: str) -> str:
    """Normalize a column name, e.g. ``' Unit-Price (INR)'`` becomes ``'unit_price_inr'``."""
    return name.strip().lower().translate(_HEADER_TRANSLATION)


def clean_header(header: Column) -> Column:
    """Apply the ``clean_column_name`` rules to headers stored as data, such as worksheet cells."""
    stripped = regexp_replace(header, r"(?U)\A\s+|\s+\z", "")
    return translate(lower(stripped), _HEADER_SEPARATORS + _HEADER_REMOVED_CHARS, "__")


def title_case(text: Column) -> Column:
    """Trim surrounding spaces and convert each space-separated word to title case."""
    return initcap(trim(text))


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements``, leaving unmapped values unchanged."""
    if not replacements:
        return text
    lookup_map = create_map(
        *(lit(item) for pair in replacements.items() for item in pair)
    )
    return coalesce(try_element_at(lookup_map, text), text)


def clean_label(
    text: Column, column_name: str, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Standardize a label for a silver column: fill nulls, title-case and expand category names."""
    if column_name in rules.null_fills:
        text = coalesce(text, lit(rules.null_fills[column_name]))
    label = title_case(text)
    return recode(label, rules.category_names) if column_name == "category" else label


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal or scientific number with no padding or separators."""
    return text.rlike(_NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether the text is an optionally signed string of digits that fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given SQL type, returning null unless it is exactly such a value."""
    if data_type == "bigint":
        return _parse_whole_number(text)
    if data_type == "double":
        return when(is_number(text), text.try_cast("double"))
    return text.try_cast(data_type)


def _parse_whole_number(text: Column) -> Column:
    """Parse a bigint without rounding: ``'12.0'`` and ``'1.2E1'`` give 12, ``'1.5'`` gives null."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2, 3)
    )
    last_nonzero_pos = length(
        regexp_extract(concat(int_part, frac_part), r"\A.*[1-9]", 0)
    )
    point_pos = length(int_part).cast("bigint") + coalesce(
        exponent.try_cast("int"), lit(0)
    )
    is_whole = is_number(text) & (last_nonzero_pos <= greatest(point_pos, lit(0)))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_whole, text.try_cast("decimal(19,0)").try_cast("bigint")
    )
