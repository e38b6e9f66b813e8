"""Strict parsing of small JSON documents stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    replace,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

from tonemill.functions.binding import let
from tonemill.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"


def parse_json_object(document: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys, returning null unless the text is exactly one complete JSON object.

    Values are returned as variants to distinguish ``5``, ``5.0``, ``"5"``, ``null`` and a missing key.
    ``from_json`` ignores trailing content after the first value, so the document is wrapped in an
    array with a sentinel appended, and is accepted only if that sentinel is the second element.
    """
    schema = StructType(
        [
            *(StructField(key, VariantType()) for key in keys),
            StructField(_END_SENTINEL, LongType()),
        ]
    )
    sentinel = xxhash64(document)
    wrapped = concat(
        lit("["),
        document,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    return let(
        from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS),
        lambda parsed: when(get(parsed, 1)[_END_SENTINEL] == sentinel, get(parsed, 0)),
    )


def nan_as_null(document: Column) -> Column:
    """Replace ``NaN`` with JSON ``null``. The leading space keeps ``-NaN`` and ``\\NaN`` invalid."""
    return replace(document, lit("NaN"), lit(" null"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number, else null. Strings stay quoted and fail the cast."""
    return finite_or_null(to_json(value).try_cast("double"))


def json_integer(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer within range, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))
