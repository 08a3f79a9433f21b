"""Build the contact list that radios load to display caller details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.text import title_case
from radiolog.operators.roster.heard import recency_order
from radiolog.plans.numbering import with_row_numbers
from radiolog.schemas import CONTACT_DETAILS


def format_contacts(roster: DataFrame, surname_initial: bool = False) -> DataFrame:
    """Keep the radios that have a callsign and normalize their case. Whitespace is not trimmed.

    A null name becomes an empty string; other null details stay null. `surname_initial` appends
    the first letter of the surname to the name.
    """
    initial_cols = [F.upper(F.left("surname", F.lit(1)))] if surname_initial else []
    return roster.where(F.col("callsign") != "").select(
        "radio_id",
        "last_heard",
        F.upper("callsign").alias("callsign"),
        F.concat_ws("", title_case("name"), *initial_cols).alias("name"),
        *(
            title_case(col_name).alias(col_name)
            for col_name in ("city", "state", "country")
        ),
    )


def build_exportable_contacts(
    roster: DataFrame, surname_initial: bool = False
) -> DataFrame:
    """Return formatted contacts, most recently heard first, numbered from 1 as `contact_no`."""
    return with_row_numbers(
        format_contacts(roster, surname_initial), recency_order(), "contact_no"
    )


def contact_changes(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Diff two rosters' formatted contacts and return those `added`, `dropped` or `altered`."""
    old_contacts, new_contacts = (
        format_contacts(roster).select(
            "radio_id", F.struct(*CONTACT_DETAILS).alias(side)
        )
        for side, roster in (("old", old_roster), ("new", new_roster))
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .otherwise("altered")
    )
    detail_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in CONTACT_DETAILS
    )
    return (
        old_contacts.join(new_contacts, "radio_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select("radio_id", change_type.alias("change_type"), *detail_cols)
    )
