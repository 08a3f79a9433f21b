"""Derive talkgroup names from raw call destination labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aliases = Sequence[tuple[str, str]]

# Routing suffix that a bridge appends to a label: "-3141", ".CC" or ".CC.East", optionally after "~2".
# The lookahead is only an optimization to skip non-matching characters quickly.
ROUTING_SUFFIX = r"(?is)(?=[-.~])(?:~2)?(?:-[0-9]++|\.CC(?:\..*+)?)\z"

# Maps the network's channel names, including the time slot, to the names used in reports.
DEFAULT_ALIASES: Aliases = (
    ("Audio Test 2", "Audio Test"),
    ("BC 1", "BC"),
    ("Bridge 2", "Bridge"),
    ("California 1", "California"),
    ("Cascades 1", "Cascades"),
    ("I.84", "I-84 2"),
    ("Idaho 1", "Idaho"),
    ("Inland 1", "Inland"),
    ("Oregon 1", "Oregon"),
    ("PNWR 2", "PNWR"),
    ("Parrot 1", "Parrot"),
    ("SoCal 2", "SoCal"),
)


def talkgroup_of(
    dest_group: Column | str, aliases: Aliases = DEFAULT_ALIASES
) -> Column:
    """Strip the routing suffix, then apply the aliases in order as substring replacements.

    This is not idempotent, so always pass the raw label. For example, "I.84" becomes "I-84 2", and
    "Net-1-2" becomes "Net-1", which a second pass would shorten again.
    """
    name = F.regexp_replace(dest_group, ROUTING_SUFFIX, "")
    for substring, replacement in aliases:
        name = F.replace(name, F.lit(substring), F.lit(replacement))
    return name


def with_talkgroup(calls: DataFrame) -> DataFrame:
    """Add the `talkgroup` column if it is missing. Calls read from the store already have it."""
    if "talkgroup" in calls.columns:
        return calls
    return calls.withColumn("talkgroup", talkgroup_of("dest_group"))
