"""Single-user lookups against the current registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.operators.registry.history import get_current_users
from radiolog.schemas import CONTACT_DETAILS


def build_user_directory(history: DataFrame) -> DataFrame:
    """Return the current contact details for every registered radio id."""
    return get_current_users(history).select("radio_id", *CONTACT_DETAILS)


def user_by_id(history: DataFrame, radio_id: int) -> DataFrame:
    return build_user_directory(history).where(F.col("radio_id") == radio_id)


def user_by_callsign(history: DataFrame, callsign: str) -> DataFrame:
    """Return the current users with a callsign. Only the argument is upper-cased, not the stored value."""
    callsign_col = F.col("callsign")
    return build_user_directory(history).where(
        (callsign_col == F.upper(F.lit(callsign))) & (callsign_col != "")
    )
