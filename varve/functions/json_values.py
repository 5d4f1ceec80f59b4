"""Strict JSON (RFC 8259) parsing, member access, exact type conversions and flattening to any depth.

There are two ways to parse a document. ``parse_strict`` returns a variant, which preserves the type of every value.
``member_texts`` is about twice as fast to read from, but does not distinguish the string "5" from the number 5.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    from_json,
    get,
    json_object_keys,
    least,
    length,
    lit,
    map_entries,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    schema_of_variant,
    size,
    sort_array,
    str_to_map,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from varve.functions.times import parse_date

# Spark's JSON parser rejects documents nested deeper than this.
MAX_DEPTH = 1000

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Spark ignores trailing content after the first value. To detect it, the input is wrapped in an array and followed by
# this random sentinel. The sentinel is parsed as the second element only if there is no trailing content.
_SENTINEL = uuid.uuid4().hex[:16]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maps the prefix of a Spark variant type name to the JSON type name.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def parse_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one JSON value."""
    pair = elements(try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))))
    return get(pair, when(get(pair, 1).try_cast("string") == _SENTINEL, 0))


def parse_strict_sql(text: str) -> str:
    """Return the SQL equivalent of ``parse_strict``, for use in view definitions."""
    pair = f"try_cast(try_parse_json(concat('[', {text}, ',\"{_SENTINEL}\"]')) AS array<variant>)"
    return f"get({pair}, CASE WHEN try_cast(get({pair}, 1) AS string) = '{_SENTINEL}' THEN 0 END)"


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one JSON object."""
    return parse_strict(when(starts_with_object(text), text))


def member_texts(text: Column) -> Column:
    """Parse ``text`` as a map of strings, or return null unless it is exactly one JSON object.

    Strings are unquoted, JSON null becomes null, and all other values are returned as compact JSON.
    """
    wrapped = concat(lit("["), text, lit(f',{{"seal":"{_SENTINEL}"}}]'))
    pair = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return get(pair, when(get(pair, 1)["seal"] == _SENTINEL, 0))


def starts_with_object(text: Column) -> Column:
    """Check whether the text starts with ``{``, ignoring leading whitespace."""
    return text.startswith("{") | text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def is_null_or_empty_object(text: Column) -> Column:
    """Check whether the text is null or an empty JSON object."""
    return text.isNull() | (
        ~text.contains('"')
        & text.rlike(
            rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
        )
    )


def get_member(value: Column, *names: str) -> Column:
    """Return the value at a path of member names, matched exactly, or null if it is missing."""
    path = "".join(f"['{name}']" if '"' in name else f'["{name}"]' for name in names)
    return try_variant_get(value, f"${path}", "variant")


def object_to_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants; return null for any other value."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return value.try_cast("array<variant>")


def member_count(text: Column) -> Column:
    """Count the top-level members of well-formed JSON text; return null unless it is an object."""
    return array_size(json_object_keys(text))


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_by_prefix = str_to_map(
        lit(",".join(f"{prefix}:{name}" for prefix, name in _JSON_TYPES.items()))
    )
    return type_by_prefix[substring(schema_of_variant(value), 1, 3)]


def exact_type(value: Column) -> Column:
    """Return the ``json_type``, with numbers classified as ``integer`` or ``float``."""
    type_name = json_type(value)
    return (
        when(type_name != "number", type_name)
        .when(is_integer(value), "integer")
        .when(type_name == "number", "float")
    )


def is_integer(value: Column) -> Column:
    """Check whether the value is an integer stored exactly rather than as a double."""
    return schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL\(\d+,0\))\z")


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_date(value: Column) -> Column:
    """Parse a JSON string as a date, or return null unless it is a valid date in strict ``yyyy-MM-dd`` format."""
    return parse_date(value.try_cast("string"))


def as_rounded_int(value: Column) -> Column:
    """Convert an optionally signed digit string, or a number rounded half away from zero, to an int if it fits."""
    rounded = value.try_cast("decimal(38,0)").try_cast("int")
    return when(json_type(value) == "number", rounded).otherwise(
        parse_int(value.try_cast("string"))
    )


def as_whole_int(value: Column) -> Column:
    """Convert a whole JSON number, such as 25 or 2.5E1, to an int if it fits. Other values are not coerced."""
    is_whole_double = (schema_of_variant(value) == "DOUBLE") & (
        value.try_cast("double") % 1 == 0
    )
    return when(is_integer(value) | is_whole_double, value.try_cast("int"))


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an int; return null on overflow or for any other text."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def surely_string(member_text: Column) -> Column:
    """Return a ``member_texts`` value if it can only have come from a JSON string, otherwise null."""
    return when(~member_text.rlike(r'\A(?:[-\d\[{"]|true\z|false\z)'), member_text)


def to_canonical_json(value: Column) -> Column:
    """Serialize to JSON that is independent of the original member order, whitespace and escaping."""
    return to_json(value)


def to_comparable_json(text: Column) -> Column:
    """Normalize well-formed JSON so equal values have equal text. Unlike in ``to_canonical_json``, 1E2 equals 100.

    Variants round integers longer than 38 digits, so their original digits are appended to the result.
    """
    canonical = to_canonical_json(try_parse_json(text))
    tokens = regexp_extract_all(
        canonical, lit(r'"(?:[^"\\]++|\\.)*+"|[-\d.E]++|[^"]'), lit(0)
    )
    # Only numbers with an exponent or too many digits for a decimal are parsed as doubles.
    may_contain_double = text.rlike(r"\d[eE][-+]?\d|[\d.]{39}")
    normalized = when(
        may_contain_double,
        array_join(transform(tokens, _expand_scientific_notation), ""),
    ).otherwise(canonical)
    long_integers = regexp_extract_all(text, lit(r"(?<![\d.])(?=\d{39})(\d{17,}[1-9])"))
    return concat(normalized, lit(" "), array_join(sort_array(long_integers), " "))


def quote_json_string(text: Column) -> Column:
    """Quote and escape the text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def depth_upper_bound(text: Column) -> Column:
    """Return an upper bound on nesting depth: the number of opening brackets, capped at ``MAX_DEPTH``."""
    return least(regexp_count(text, lit(r"[\[{]")), lit(MAX_DEPTH))


def json_pointer(parent: Column, name: Column) -> Column:
    """Build the JSON Pointer (RFC 6901) to the member ``name`` of the object at ``parent``."""
    return concat(
        parent,
        lit("/"),
        replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1")),
    )


def flatten_subtree(
    path: Column, value: Column, max_depth: Column, *, number_positions: bool
) -> Column:
    """Flatten the value at ``path`` and all its descendants into an array of ``(path, value)`` structs.

    Array indices are written as numbers if ``number_positions`` is set, otherwise as ``*``. The tree is traversed
    breadth-first for at most ``max_depth`` levels, which needs neither recursion nor a shuffle.
    """

    def make_node(node_path: Column, node_value: Column) -> Column:
        return struct(node_path.alias("path"), node_value.alias("value"))

    def get_children(parent: Column) -> Column:
        def make_element_node(element: Column, index: Column) -> Column:
            segment = index.cast("string") if number_positions else lit("*")
            return make_node(concat_ws("/", parent["path"], segment), element)

        entries = map_entries(object_to_map(parent["value"]))
        member_nodes = transform(
            entries,
            lambda entry: make_node(
                json_pointer(parent["path"], entry["key"]), entry["value"]
            ),
        )
        return coalesce(
            member_nodes,
            transform(elements(parent["value"]), make_element_node),
            array(),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        current_level = element_at(levels, -1)
        next_level = flatten(transform(current_level, get_children))
        return when(size(current_level) == 0, levels).otherwise(
            concat(levels, array(next_level))
        )

    root_level = array(make_node(path, value))
    levels = aggregate(
        array_repeat(lit(True), max_depth), array(root_level), append_next_level
    )
    return when(json_type(value).isin("object", "array"), flatten(levels)).otherwise(
        root_level
    )


def _expand_scientific_notation(token: Column) -> Column:
    """Rewrite a variant double, such as ``1.5E10`` or ``2.0``, in variant decimal format; leave other tokens as is."""
    sign, digits, exponent = (
        regexp_extract(token, r"\A(-?)(\d\.\d*?)0*E(-?\d+)\z", group)
        for group in (1, 2, 3)
    )
    digits = replace(digits, lit("."))
    point_position = exponent.try_cast("int") + 1
    unsigned = (
        when(
            point_position <= 0,
            concat(lit("0."), repeat(lit("0"), -point_position), digits),
        )
        .when(point_position >= length(digits), rpad(digits, point_position, "0"))
        .otherwise(overlay(digits, lit("."), point_position + 1, 0))
    )
    return coalesce(
        concat(sign, unsigned),
        regexp_replace(token, r"\A(?:-(?=0\.))?(-?\d+)\.0\z", "$1"),
    )
