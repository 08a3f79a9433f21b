"""Readers and writers for the export formats: TYT and AnyTone contact lists, and a JSON roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.text import csv_record
from radiolog.schemas import CONTACT_DETAILS, LONG, TEXT, schema
from radiolog.sources.files import Location
from radiolog.sources.single_file import read_csv_records, read_lines, write_lines

# The header and the fixed values that AnyTone's programming software expects.
ANYTONE_HEADER = (
    "No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert"
)
ANYTONE_CALL_TYPE = "Private Call"
ANYTONE_CALL_ALERT = "None"
CRLF = "\r\n"

ROSTER_ELEMENT_SCHEMA = schema(
    radio_id=LONG, **dict.fromkeys(CONTACT_DETAILS, TEXT), last_heard=TEXT
)
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def write_tyt_csv(contacts_df: DataFrame, file: Location) -> None:
    """Write the output of `build_exportable_contacts` as headerless CSV. The sixth field is always null."""
    record = csv_record(
        *map(F.col, ["radio_id", "callsign", "name", "city", "state"]),
        F.lit(None),
        F.col("country"),
    )
    write_lines(contacts_df.select(record), file)


def write_anytone_csv(contacts_df: DataFrame, file: Location) -> None:
    """Write the output of `build_exportable_contacts` as CSV with a header.

    All line endings are CRLF, including those inside fields.
    """
    record = csv_record(
        *map(F.col, ["contact_no", "radio_id", *CONTACT_DETAILS]),
        *map(F.lit, [None, ANYTONE_CALL_TYPE, ANYTONE_CALL_ALERT]),
    )
    lines_df = contacts_df.select(F.replace(record, F.lit("\n"), F.lit(CRLF)))
    write_lines(lines_df, file, line_end=CRLF, head=ANYTONE_HEADER + CRLF)


def write_roster_json(roster_df: DataFrame, file: Location) -> None:
    """Write a roster as a JSON array with one element per line.

    The roster needs an `element_no` column from `with_row_numbers`.
    """
    separator = F.when(F.col("element_no") > 1, ",").otherwise("")
    element = F.to_json(F.struct(*ROSTER_ELEMENT_SCHEMA.names), JSON_OPTIONS)
    write_lines(
        roster_df.select(F.concat(separator, element)), file, head="[", tail="]"
    )


def read_tyt_csv(file: Location) -> DataFrame:
    """Read each record's raw text along with its `record_no`, `radio_id` and `has_callsign` flag."""
    return read_csv_records(file).withColumns(_parse_id_and_callsign(first_field=0))


def read_anytone_csv(file: Location) -> DataFrame:
    """Read an AnyTone CSV into the same columns as `read_tyt_csv`, with the header as record 0."""
    records_df = read_csv_records(file).select(
        (F.col("record_no") - 1).alias("record_no"),
        F.regexp_replace("record", r"\r\z", "").alias("record"),
    )
    return records_df.withColumns(_parse_id_and_callsign(first_field=1))


def read_roster_json(file: Location) -> DataFrame:
    """Read the elements of a file written by `write_roster_json`, with their `element_no`."""
    element = F.from_json(
        F.substr("line", F.lit(2)), ROSTER_ELEMENT_SCHEMA, {"mode": "FAILFAST"}
    )
    return (
        read_lines(file)
        .where(F.col("line").endswith("}"))
        .select(F.col("line_no").alias("element_no"), F.inline(F.array(element)))
    )


def _parse_id_and_callsign(first_field: int) -> dict[str, Column]:
    """Build the `radio_id` and `has_callsign` columns.

    Splitting on commas is safe because only numeric fields precede the callsign.
    """
    fields = F.split("record", ",")
    return {
        "radio_id": F.get(fields, first_field).try_cast("long"),
        "has_callsign": ~F.get(fields, first_field + 1).isin("", '""'),
    }
