"""Entity definitions: the business key, typed attributes, and column names derived from them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, try_parse_json, when

from varve.functions.json_values import (
    as_boolean,
    as_date,
    as_rounded_int,
    as_string,
    get_member,
    parse_int,
    surely_string,
)
from varve.functions.times import parse_date
from varve.operators.quality import ColumnSpec

DELETE = "D"

# ID columns that define arrival order for the change feed, its wire format and the delivery streams, respectively.
RECORD_IDS = ("sequence_number", "batch_id")
WIRE_IDS = ("sequence_key", "batch_id", "record_no")
LINE_IDS = ("line_id",)

_CONVERSIONS = {
    "int": as_rounded_int,
    "date": as_date,
    "string": as_string,
    "boolean": as_boolean,
}
# Equivalent conversions that only need a member's text. They return null when the text is ambiguous.
_FAST_PATH_CONVERSIONS = {"int": parse_int, "date": parse_date, "string": surely_string}


def id_type(name: str) -> str:
    """Return the SQL type of an arrival-order column."""
    return {"sequence_key": "string", "record_no": "int"}.get(name, "bigint")


def record_ids(feed_df: DataFrame) -> tuple[str, ...]:
    """Return the ID columns of a tabular or wire-format change feed. The first is the source log position."""
    return WIRE_IDS if WIRE_IDS[0] in feed_df.columns else RECORD_IDS


@dataclass(frozen=True)
class Attribute:
    """A member of the schemaless payload that is extracted into a typed column.

    Attributes:
        name: The column name.
        type: ``int``, ``date``, ``string`` or ``boolean``.
        path: The path to the value, as member names. Defaults to the top-level member called ``name``.
        lenient: Whether a failed conversion produces null instead of invalidating the row.
    """

    name: str
    type: str
    path: tuple[str, ...] = ()
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.type not in _CONVERSIONS:
            raise ValueError(
                f"attribute {self.name}: type must be one of {', '.join(_CONVERSIONS)}"
            )

    def value(self, payload: Column, member_texts: Column) -> Column:
        """Extract the typed value from a JSON ``payload`` and its ``member_texts``, or null if conversion fails.

        Spark only reparses the payload for the few values that the fast path cannot convert, such as 2.5.
        """
        text = member_texts[self._path[0]]
        parsed_value = when(
            text.isNotNull(), _CONVERSIONS[self.type](self._find(payload))
        )
        has_fast_path = len(self._path) == 1 and self.type in _FAST_PATH_CONVERSIONS
        return (
            coalesce(_FAST_PATH_CONVERSIONS[self.type](text), parsed_value)
            if has_fast_path
            else parsed_value
        )

    def is_present(self, payload: Column, member_texts: Column) -> Column:
        """Return whether the attribute exists in the payload and is not JSON null."""
        has_top_level = member_texts[self._path[0]].isNotNull()
        return (
            has_top_level
            if len(self._path) == 1
            else has_top_level & self._find(payload).try_cast("string").isNotNull()
        )

    @property
    def _path(self) -> tuple[str, ...]:
        return self.path or (self.name,)

    def _find(self, payload: Column) -> Column:
        return get_member(try_parse_json(payload), *self._path)


@dataclass(frozen=True)
class Entity:
    """The definition of the items in one source table.

    Attributes:
        name: The source table name, used to name the model tables and their ID columns.
        key: The business key, a string attribute that identifies an item.
        attributes: The payload members that the models track.
        arrival: The arrival-order landing columns, used to break ties between rows with the same key and timestamp.
    """

    name: str
    key: str
    attributes: tuple[Attribute, ...]
    arrival: tuple[str, ...] = ("landing_seq",)

    @classmethod
    def from_json(cls, text: str) -> Entity:
        """Parse an entity from a JSON definition such as ``{"name": "order", "key": "id", "attributes": [{...}]}``.

        Each attribute is an object with the fields of ``Attribute``.
        """
        definition = json.loads(text)
        attributes = (
            Attribute(**{**spec, "path": tuple(spec.get("path", ()))})
            for spec in definition["attributes"]
        )
        return cls(definition["name"], definition["key"], tuple(attributes))

    @property
    def payload(self) -> str:
        """The envelope field that holds all non-key attributes as JSON."""
        return f"{self.name}_attributes"

    @property
    def change_id(self) -> str:
        """The surrogate key column of the staging table."""
        return f"{self.name}_cdc_id"

    @property
    def scd1_id(self) -> str:
        """The surrogate key column of the SCD Type 1 dimension."""
        return f"{self.name}_scd1_id"

    @property
    def scd2_id(self) -> str:
        """The surrogate key column of the SCD Type 2 dimension."""
        return f"{self.name}_scd2_id"

    @property
    def attribute_names(self) -> list[str]:
        """The column names of the tracked attributes."""
        return [attribute.name for attribute in self.attributes]

    @property
    def envelope(self) -> list[str]:
        """The four fields of a landed record, all strings."""
        return [self.key, "cdc_type", "processing_timestamp", self.payload]

    @property
    def landing_ddl(self) -> str:
        """The DDL schema of the landing rows that staging reads."""
        return f"{self.envelope_ddl(self.arrival)}, file_path string, landed_at timestamp_ntz"

    @property
    def change_columns(self) -> list[str]:
        """The staging columns that are propagated to the dimensions."""
        return [
            self.key,
            "event_type",
            *self.attribute_names,
            "file_path",
            "updated_at",
        ]

    @property
    def staging_contract(self) -> list[ColumnSpec]:
        """The schema and column constraints of the staging table."""
        return [
            ColumnSpec(self.change_id, "string", not_null=True, unique=True),
            ColumnSpec(self.key, "string", not_null=True),
            ColumnSpec("event_type", "string", not_null=True),
            *(
                ColumnSpec(attribute.name, attribute.type)
                for attribute in self.attributes
            ),
            ColumnSpec("file_path", "string", not_null=True),
            ColumnSpec("updated_at", "timestamp_ntz", not_null=True),
            ColumnSpec("loaded_at", "timestamp_ntz", not_null=True),
        ]

    def envelope_ddl(self, id_columns: Sequence[str] = ()) -> str:
        """Return a DDL schema with the given ID columns followed by the envelope fields."""
        types = {name: id_type(name) for name in id_columns} | dict.fromkeys(
            self.envelope, "string"
        )
        return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())

    def also_tracking(self, *attributes: Attribute) -> Entity:
        """Return a copy with additional attributes. They are marked lenient so that valid rows stay valid."""
        return replace(
            self,
            attributes=(
                *self.attributes,
                *(replace(a, lenient=True) for a in attributes),
            ),
        )

    def leniently(self) -> Entity:
        """Return a copy with all attributes marked lenient."""
        return replace(self, attributes=()).also_tracking(*self.attributes)


USERS = Entity(
    name="user",
    key="user_id",
    attributes=(
        Attribute("partner_id", "int"),
        Attribute("program_id", "int"),
        Attribute("program_start_date", "date"),
        Attribute("client_name", "string"),
    ),
)
