"""The user settings document collection: CSV exports and the join to the user dimension."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from varve.execution import cached, with_column_once
from varve.functions.json_values import (
    as_boolean,
    as_string,
    as_whole_int,
    get_member,
    parse_object,
)
from varve.operators.documents import parse_json_objects
from varve.operators.scd import latest_per_key
from varve.plans.dimensions import is_live
from varve.sources.csv_files import read_csv, write_csv
from varve.sources.locations import Location


@dataclass(frozen=True)
class Field:
    """A column of the flattened export, defined by its JSON path and type conversion."""

    name: str
    path: Sequence[str]
    convert: Callable[[Column], Column] = as_string

    def column(self) -> Column:
        """Extract the field's typed value from the parsed ``document`` column."""
        return self.convert(get_member(col("document"), *self.path)).alias(self.name)


SETTINGS_FIELDS = (
    Field("user_id", ["user_id"]),
    Field("theme", ["theme"]),
    Field("locale", ["locale"]),
    Field("signature", ["signature"]),
    Field("page_size", ["page_size"], as_whole_int),
    Field("email_alerts", ["alerts", "email"], as_boolean),
)


def export_documents(documents: DataFrame, target: Location) -> DataFrame:
    """Export each id and document text, unparsed, to ``documents-csv/``, and return the export as read back."""
    df = documents.select("doc_id", "doc")
    output_dir = target / "documents-csv"
    write_csv(df, output_dir)
    return read_csv(output_dir, df.schema)


def export_fields(
    documents: DataFrame, target: Location, fields: Sequence[Field] = SETTINGS_FIELDS
) -> DataFrame:
    """Export one typed column per field to ``fields-csv/``, then read back and return the export.

    Documents that are not JSON objects are written to ``error-data/documents-csv/`` unchanged.
    """
    output_dir = target / "fields-csv"
    flat = with_column_once(documents, "document", parse_object(col("doc"))).select(
        "doc_id",
        *(field.column() for field in fields),
        when(isnull("document"), struct("doc")).alias("_broken"),
    )
    with cached(flat):
        valid = flat.where("_broken is null").drop("_broken")
        write_csv(valid, output_dir)
        malformed = (
            flat.where("_broken is not null")
            .select("doc_id", "_broken.doc")
            .hint("rebalance")
        )
        write_csv(malformed, target / "error-data" / "documents-csv")
    return read_csv(output_dir, valid.schema)


def users_with_settings(users: DataFrame, documents: DataFrame) -> DataFrame:
    """Full outer join the SCD type 1 user dimension with each user's latest settings document."""
    columns = ("user_id", "theme", "locale", "email_alerts")
    flat = parse_json_objects(documents, "doc").select(
        "doc_id", *(f.column() for f in SETTINGS_FIELDS if f.name in columns)
    )
    doc_count = count("*").alias("doc_count")
    latest_settings = latest_per_key(
        flat.where("user_id is not null"), ["user_id"], ["doc_id"], [doc_count]
    )
    status = (
        when(isnull("event_type"), "unknown")
        .when(is_live(), "live")
        .otherwise("deleted")
    )
    return users.join(latest_settings, "user_id", "full").select(
        "user_id",
        status.alias("user_status"),
        "partner_id",
        "program_id",
        coalesce("doc_count", lit(0)).alias("doc_count"),
        "doc_id",
        *columns[1:],
    )
