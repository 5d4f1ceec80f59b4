"""Hashed surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get_json_object,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    substr,
    to_json,
    typeof,
    unhex,
    when,
)

from varve.functions.times import format_millis

_UTC_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"}

# Sentinels that sort before and after every numeric sequence key.
NO_SEQUENCE, AFTER_ALL_SEQUENCES = "", "~"

_LENGTH_PREFIX_WIDTH = 10


def hash_key(*columns: str | Column) -> Column:
    """Return the uppercase hex MD5 of the column values, formatted as strings and joined by ``|``.

    Timestamps use millisecond precision and ignore the session time zone. Nulls are skipped and ``|`` is not
    escaped, so ``("a", null)`` and ``(null, "a")`` produce the same key; stored IDs depend on this format.
    """
    key_parts = [
        _format_key_value(col(column) if isinstance(column, str) else column)
        for column in columns
    ]
    return F.hex(unhex(md5(concat_ws("|", *key_parts))))


def _format_key_value(value: Column) -> Column:
    # typeof is constant-folded, so the optimizer keeps only the branch for the column's type.
    type_name = typeof(value)
    return (
        when(type_name == "timestamp_ntz", format_millis(value))
        .when(
            type_name == "timestamp",
            get_json_object(to_json(array(value), _UTC_JSON_OPTIONS), "$[0]"),
        )
        .otherwise(value.cast("string"))
    )


def sequence_key(number: Column) -> Column:
    """Encode a digit string of any length as a key that sorts numerically: its zero-padded length, then its digits.

    Leading zeros are ignored. Any input other than ASCII digits, including null, returns ``NO_SEQUENCE``.
    """
    digits = regexp_replace(number, r"\A0+(?=\d)", "")
    length_prefix = lpad(length(digits).cast("string"), _LENGTH_PREFIX_WIDTH, "0")
    return when(number.rlike(r"\A\d+\z"), concat(length_prefix, digits)).otherwise(
        NO_SEQUENCE
    )


def sequence_number(key: Column) -> Column:
    """Extract the digits from a ``sequence_key``, or return null if it does not encode a number."""
    return nullif(substr(key, lit(_LENGTH_PREFIX_WIDTH + 1)), lit(""))
