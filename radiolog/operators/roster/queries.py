"""Roster queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from radiolog.operators.roster import contacts, heard
from radiolog.sources.tables import read_table


def last_heard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest call time for each valid radio id."""
    return heard.aggregate_heard_radios(read_table(spark, data_dir, "calls")).select(
        "radio_id", "last_heard"
    )


def heard_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every heard radio with all its current registry details."""
    return heard.heard_roster(*_read_calls_and_history(spark, data_dir))


def roster_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public view of the roster, most recently heard first."""
    return heard.sort_by_recency(heard_roster(spark, data_dir))


def exportable_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered, formatted contacts used to generate the contact files."""
    return contacts.build_exportable_contacts(heard_roster(spark, data_dir))


def operator_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster aggregated by callsign."""
    return heard.build_operator_roster(*_read_calls_and_history(spark, data_dir))


def unregistered_radios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radios that transmit without a usable registry entry."""
    return heard.find_unregistered_radios(*_read_calls_and_history(spark, data_dir))


def activity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up radios, calls and airtime by state, country and grand total."""
    return heard.aggregate_activity_by_region(*_read_calls_and_history(spark, data_dir))


def _read_calls_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "calls"), read_table(
        spark, data_dir, "registry_history"
    )
