"""Parse and validate the pages of a registry download, each a JSON document `{"users": [...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from radiolog.functions.text import blank_to_null
from radiolog.plans.projections import with_columns_evaluated_once, let
from radiolog.schemas import (
    OPTIONAL_DETAILS,
    REGISTRY_FINDINGS,
    TEXT,
    USER_CONTENT,
    schema,
)

MAX_CALLSIGN_LENGTH = 16
PAGE_LEVEL_POS = -1

# Ids can be JSON numbers or strings, so read them as strings and validate them afterwards.
USER_SCHEMA = schema(**dict.fromkeys(USER_CONTENT, TEXT))
DOCUMENT_SCHEMA = schema(users=ArrayType(USER_SCHEMA), end_marker=TEXT)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_page_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into one cleaned row per user, with a rejection `reason` if validation fails.

    A page without users still yields one row, at position PAGE_LEVEL_POS, so that no snapshot is lost.
    Its reason is "bad_page" if the page cannot be parsed.
    """
    parsed = with_columns_evaluated_once(
        pages, users=_parse_users(F.col("body"))
    ).withColumn("is_readable", F.isnotnull("users"))
    exploded = parsed.select("*", F.posexplode_outer("users").alias("pos", "user"))

    user = F.col("user")
    radio_id = F.when(
        user["radio_id"].rlike(r"\A[+-]?[0-9]++\z"), user["radio_id"].try_cast("int")
    )
    reason = (
        F.when(~F.col("is_readable"), "bad_page")
        .when(F.isnull("pos"), None)
        .when(radio_id.isNull(), "bad_id")
        .when(user["callsign"].isNull(), "no_callsign")
        .when(F.length(user["callsign"]) > MAX_CALLSIGN_LENGTH, "long_callsign")
    )
    return exploded.select(
        "page_id",
        F.coalesce("pos", F.lit(PAGE_LEVEL_POS)).alias("pos"),
        "snapshot_ts",
        radio_id.cast("long").alias("radio_id"),
        user["callsign"].alias("callsign"),
        *(blank_to_null(user[name]).alias(name) for name in OPTIONAL_DETAILS),
        reason.alias("reason"),
    )


def is_user() -> Column:
    return F.col("pos") != PAGE_LEVEL_POS


def filter_user_entries(entries: DataFrame) -> DataFrame:
    """Return the user rows from `parse_page_entries`, including duplicate and invalid ones."""
    return entries.where(is_user()).drop("reason")


def findings(entries: DataFrame) -> DataFrame:
    """Return the invalid pages and users from `parse_page_entries`. Any one rejects its entire snapshot."""
    return entries.where(F.isnotnull("reason")).select(REGISTRY_FINDINGS.names)


def _parse_users(body: Column) -> Column:
    """Parse the `users` array. Return null unless the body is one valid JSON document listing objects.

    The JSON parser stops after the first value and ignores trailing content. To detect that, the body
    is wrapped as the first element of an array and accepted only if an end marker directly follows it.
    The marker is a hash of the body, so the body cannot contain it.
    """
    end_marker = F.sha2(body, 256)
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"end_marker":"'), end_marker, F.lit('"}]')
    )
    documents = F.from_json(
        wrapped_body, ArrayType(DOCUMENT_SCHEMA), STRICT_JSON_OPTIONS
    )

    def extract_users_if_valid(parsed: Column) -> Column:
        is_single_document = (F.size(parsed) == 2) & (
            F.get(parsed, 1)["end_marker"] == end_marker
        )
        users = F.get(parsed, 0)["users"]
        return F.when(
            is_single_document & F.forall(users, lambda user: user.isNotNull()), users
        )

    return let(documents, extract_users_if_valid)
