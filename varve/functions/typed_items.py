"""Encode and decode DynamoDB-style typed items, in which every value is wrapped in a type tag.

``{"name": {"S": "x"}, "sizes": {"L": [{"N": "1.0"}]}}`` decodes to ``{"name":"x","sizes":[1]}``. S is a
string, N a number, M a nested item and L a list. A value with any other tag is dropped from an item and
becomes null in a list.

Items are expected in the format returned by ``member_texts``: a map from attribute names to compact typed values.
Decoding only strips type wrappers, which look the same at every depth. Nested values are therefore decoded in a
few string passes that run in the JVM, need no recursion and have no depth limit.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    forall,
    get,
    get_json_object,
    length,
    lit,
    map_filter,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from varve.functions.json_values import to_canonical_json, quote_json_string

DECODED_TAGS = ("S", "N", "M", "L")

# These patterns assume compact JSON with no quote characters inside strings; see _mask_escaped_quotes.
_STRING_PATTERN = r'"[^"]*+"'
_UNSUPPORTED_TAG_PATTERN = rf'\{{"(?![SNML]")\w++":(?:\w++|{_STRING_PATTERN}|\[(?:{_STRING_PATTERN}|[^"\]])*+\])\}}'
_UNSUPPORTED_MEMBERS_PATTERN = rf",{_STRING_PATTERN}:{_UNSUPPORTED_TAG_PATTERN}|(\{{)(?:{_STRING_PATTERN}:{_UNSUPPORTED_TAG_PATTERN},?)++"
_TYPE_WRAPPER_PATTERN = "|".join(
    [
        rf"({_STRING_PATTERN})",  # Keep member names
        rf'\{{"S":({_STRING_PATTERN})\}}',  # Unwrap strings
        r'\{"[ML]":([\[{])',  # Strip the wrapper prefix of a nested item or list
        r"([\]}])\}",  # Strip the wrapper's closing brace
    ]
)

_NUMBER_PREFIX_PATTERN = r'\{"N":"'
# Numbers that need no normalization: short integers, and short decimals with a nonzero fraction.
_PLAIN_NUMBER_PATTERN = (
    r"(?:0|-?[1-9]\d{0,17}|-?(?:0|[1-9]\d{0,8})\.(?=0*[1-9])\d{1,6})"
)


def get_type_tag(typed_value: Column) -> Column:
    """Return the type tag of a compact typed value."""
    return substr(substring_index(typed_value, '"', 2), lit(3))


def get_scalar_text(typed_value: Column) -> Column:
    """Return the text of a value tagged S or N, otherwise null."""
    return coalesce(
        get_json_object(typed_value, "$.S"), get_json_object(typed_value, "$.N")
    )


def get_string_attribute(item: Column, name: str) -> Column:
    """Return the value of a top-level attribute tagged S, otherwise null."""
    return get_json_object(item[name], "$.S")


def canonicalize_typed_value(typed_value: Column) -> Column:
    """Normalize a compact typed value so equal values have equal text regardless of member order."""
    return when(
        typed_value.contains('{"M":{'), to_canonical_json(try_parse_json(typed_value))
    ).otherwise(typed_value)


def is_decodable(item: Column) -> Column:
    """Check that the item is not null and all its numbers have a magnitude below 1E+38."""
    numbers_to_check = regexp_extract_all(
        array_join(map_values(item), ","),
        lit(rf'{_NUMBER_PREFIX_PATTERN}(?!{_PLAIN_NUMBER_PATTERN}")([^"]*)'),
    )
    return item.isNotNull() & forall(
        numbers_to_check, lambda number: _to_json_number(number).isNotNull()
    )


def decode_item(item: Column, without: str | None = None) -> Column:
    """Convert a decodable item to a plain JSON object, excluding the top-level attribute named by ``without``."""
    attributes = map_filter(
        item,
        lambda name, typed_value: ~name.eqNullSafe(without)
        & get_type_tag(typed_value).isin(*DECODED_TAGS),
    )
    pairs = transform_values(
        attributes,
        lambda name, typed_value: concat(
            quote_json_string(name), lit(":"), _decode_value(typed_value)
        ),
    )
    return concat(lit("{"), array_join(map_values(pairs), ","), lit("}"))


def encode_item(tags: Mapping[str, str]) -> Column:
    """Build a struct that ``to_json`` serializes as a typed item. ``tags`` maps each column to S, N or BOOL.

    Null columns are omitted from the serialized item.
    """

    def encode_attribute(name: str, tag: str) -> Column:
        value = col(name).cast("boolean" if tag == "BOOL" else "string")
        return when(value.isNotNull(), struct(value.alias(tag))).alias(name)

    return struct(*(encode_attribute(name, tag) for name, tag in tags.items()))


def _decode_value(typed_value: Column) -> Column:
    def strip_wrapper(prefix: str, suffix: str) -> Column:
        return substr(
            typed_value,
            lit(len(prefix) + 1),
            length(typed_value) - len(prefix + suffix),
        )

    return (
        when(typed_value.startswith('{"S":'), strip_wrapper('{"S":', "}"))
        .when(
            typed_value.startswith('{"N":'),
            _to_json_number(strip_wrapper('{"N":"', '"}')),
        )
        .otherwise(_decode_nested(typed_value))
    )


def _decode_nested(typed_value: Column) -> Column:
    text = regexp_replace(
        _mask_escaped_quotes(typed_value), _UNSUPPORTED_MEMBERS_PATTERN, "$1"
    )
    text = regexp_replace(text, _UNSUPPORTED_TAG_PATTERN, "null")
    return regexp_replace(_unwrap_numbers(text), _TYPE_WRAPPER_PATTERN, "$1$2$3$4")


def _mask_escaped_quotes(text: Column) -> Column:
    """Replace escaped backslashes and quotes with Unicode escapes, so every remaining quote delimits a string."""
    return replace(
        replace(text, lit(r"\\"), lit(r"\u005c")), lit(r"\""), lit(r"\u0022")
    )


def _unwrap_numbers(text: Column) -> Column:
    def unwrap(segment: Column, index: Column) -> Column:
        number = substring_index(segment, '"}', 1)
        rest = substr(segment, length(number) + len('"}') + 1)
        return when(index == 0, segment).otherwise(
            concat(_to_json_number(number), rest)
        )

    return array_join(transform(split(text, _NUMBER_PREFIX_PATTERN), unwrap), "")


def _to_json_number(number: Column) -> Column:
    """Convert decimal text to a JSON number: exact for integers, otherwise the nearest double; null on overflow.

    Integers are detected from the text, because no decimal type can represent both 1E+37 and 1E-130.
    """
    parts = split(number, "[eE]")
    mantissa = get(parts, 0)
    exponent = coalesce(get(parts, 1).try_cast("int"), lit(0))
    decimal_places = length(split_part(mantissa, lit("."), lit(2)))
    trailing_zeros = length(regexp_extract(replace(mantissa, lit(".")), r"0*\z", 0))
    # Add an exponent so a double such as 1.0, rounded from 1.00000000000000000001, is not parsed as an integer.
    double_text = regexp_replace(
        number.try_cast("double").cast("string"), r"\.0\z", ".0E0"
    )
    return (
        when(number.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z"), number)
        .when(mantissa.rlike(r"\A[+-]?[0.]+\z"), "0")
        .when(
            exponent >= decimal_places - trailing_zeros,
            number.try_cast("decimal(38,0)").cast("string"),
        )
        .otherwise(double_text)
    )
