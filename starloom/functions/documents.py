"""Strictly typed accessors for JSON documents stored as variants.

Spark's built-in casts are lenient: they coerce ``"1.5"`` and ``true`` to numbers and any value to
a string. These accessors return null unless the JSON value has the requested type, so a loader can
distinguish a type mismatch (present, but read as null) from a missing field.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    element_at,
    floor,
    is_variant_null,
    length,
    lit,
    map_keys,
    nullif,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType

from starloom.functions import ColumnOrName, as_column

# Randomized so that an input document cannot spoof the sentinel.
_END_SENTINEL = uuid4().hex


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of treating the object as malformed.

    Spark only exposes this as a session config, so loaders call this function before parsing.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse JSON text as a variant; return null unless it is exactly one well-formed value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel, which is the second element only if nothing else trails the
    value.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return when(is_single_value, try_variant_get(pair, "$[0]", "variant"))

    return _let(wrapped, unwrap)


def member(document: ColumnOrName, path: str) -> Column:
    """Return the value at a dotted path such as ``name.common``, or null if it is missing."""
    return try_variant_get(document, f"$.{path}", "variant")


def is_null_or_missing(value: ColumnOrName) -> Column:
    """Return whether a value is missing or JSON null."""
    return as_column(value).isNull() | is_variant_null(value)


def is_object(value: ColumnOrName) -> Column:
    """Return whether a value is a JSON object."""
    return as_column(value).try_cast("struct<_:variant>").isNotNull()


def as_map(value: ColumnOrName) -> Column:
    """Cast a JSON object to a map of variants."""
    return as_column(value).try_cast("map<string,variant>")


def as_array(value: ColumnOrName) -> Column:
    """Cast a JSON array to an array of variants."""
    return as_column(value).try_cast("array<variant>")


def as_text(value: ColumnOrName) -> Column:
    """Return the decoded value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def as_number(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast a JSON number to ``data_type``, or return null if it does not fit.

    Decimal types round the value; integer types accept only whole numbers.
    """
    json_text = to_json(value)
    if not isinstance(data_type, IntegralType):
        return json_text.try_cast(data_type)
    decimal_value = json_text.try_cast("decimal(38,19)")
    return when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(data_type)
    )


def as_json(value: ColumnOrName) -> Column:
    """Serialize a value as compact JSON; return null if it is missing or JSON null."""
    return nullif(to_json(value), lit("null"))


def sorted_entries(value: ColumnOrName) -> Column:
    """Return an object's ``key``/``value`` entries, sorted by key length in bytes and then by key.

    Any value other than an object gives an empty array.
    """
    fields = as_map(value)
    sort_keys = transform(
        coalesce(map_keys(fields), array()),
        lambda key: struct(octet_length(key).alias("bytes"), key.alias("key")),
    )
    return transform(
        sort_array(sort_keys)["key"],
        lambda key: struct(key.alias("key"), element_at(fields, key).alias("value")),
    )


def parse_leading_numbers(
    array_json: ColumnOrName, count: Column, data_type: DataType
) -> Column:
    """Parse the first ``count`` elements of an array serialized by `as_json` as ``data_type``.

    Return null if any of them is neither null nor a number that fits the type. Splitting on commas
    is several times faster than casting each variant, and it is safe: only strings and nested
    containers can contain commas, and their first fragment already fails to parse as a number.
    """
    array_body = substr(array_json, lit(2), length(array_json) - 2)
    if isinstance(data_type, IntegralType):
        array_body = regexp_replace(array_body, r"\.0(?=,|\z)", "")

    def cast_elements(elements: Column) -> Column:
        non_null_count = size(array_remove(elements, "null"))
        return _let(
            elements.try_cast(ArrayType(data_type)),
            lambda numbers: when(
                size(array_compact(numbers)) == non_null_count, numbers
            ),
        )

    return _let(F.slice(split(array_body, ","), 1, count), cast_elements)
