"""Export the roster to files. Rerunning an export overwrites its output file."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import to_utc
from radiolog.operators.roster.contacts import build_exportable_contacts
from radiolog.operators.roster.heard import heard_roster, recency_order
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.numbering import with_row_numbers
from radiolog.schemas import CONTACT_DETAILS
from radiolog.sources import contact_files
from radiolog.sources.files import Location
from radiolog.sources.store import Store

FILE_NAMES = {
    "tyt_csv": "contacts-tyt.csv",
    "anytone_csv": "contacts-anytone.csv",
    "roster_json": "roster.json",
}
FOLDER_NAME_FORMAT = "%Y%m%dT%H%M%S"


def export_file(store: Store, file_format: str, path: str) -> None:
    """Write the store's roster to `path` in one of the formats in FILE_NAMES."""
    write_file(read_roster(store), file_format, Location(store.spark, path))


def export_bundle(
    store: Store, output_dir: str | None = None, now: datetime | None = None
) -> Location:
    """Write all three files to `output_dir`, defaulting to a new timestamped directory in the store."""
    bundle_dir = (
        Location(store.spark, output_dir)
        if output_dir
        else next_timestamped_folder(store.exports, now)
    )
    write_bundle(read_roster(store), bundle_dir)
    return bundle_dir


def read_roster(store: Store) -> DataFrame:
    return heard_roster(store.all_calls(), store.registry.history())


def next_timestamped_folder(
    parent_dir: Location, now: datetime | None = None
) -> Location:
    """Return an unused directory path named by UTC timestamp, adding a second on each collision."""
    dt = to_utc(now or datetime.now(UTC))
    while (candidate_dir := parent_dir / dt.strftime(FOLDER_NAME_FORMAT)).exists():
        dt += timedelta(seconds=1)
    return candidate_dir


def write_file(roster: DataFrame, file_format: str, path: Location) -> None:
    """Write a `heard_roster` result to `path` in one of the formats in FILE_NAMES."""
    match file_format:
        case "tyt_csv":
            contact_files.write_tyt_csv(build_exportable_contacts(roster), path)
        case "anytone_csv":
            contact_files.write_anytone_csv(build_exportable_contacts(roster), path)
        case "roster_json":
            contact_files.write_roster_json(_numbered_roster(roster), path)
        case _:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {', '.join(FILE_NAMES)}"
            )


def write_bundle(roster: DataFrame, bundle_dir: Location) -> None:
    """Write all three files from a single read of the roster. A new directory is published atomically."""
    roster = _numbered_roster(roster)
    contacts = build_exportable_contacts(roster)
    is_new = not bundle_dir.exists()
    with (bundle_dir.parent if is_new else bundle_dir).staging() as staging_dir:
        staged_bundle = staging_dir / "bundle"
        run_concurrently(
            bundle_dir.spark,
            lambda: contact_files.write_tyt_csv(
                contacts, staged_bundle / FILE_NAMES["tyt_csv"]
            ),
            lambda: contact_files.write_anytone_csv(
                contacts, staged_bundle / FILE_NAMES["anytone_csv"]
            ),
            lambda: contact_files.write_roster_json(
                roster, staged_bundle / FILE_NAMES["roster_json"]
            ),
        )
        if is_new:
            staged_bundle.move_to(bundle_dir)
        else:
            for file_name in FILE_NAMES.values():
                (staged_bundle / file_name).move_over(bundle_dir / file_name)


def describe_bundle(bundle_dir: Location) -> DataFrame:
    """Read an exported bundle and return each file's entry counts and first and last radio id."""
    tyt = contact_files.read_tyt_csv(bundle_dir / FILE_NAMES["tyt_csv"])
    anytone = contact_files.read_anytone_csv(bundle_dir / FILE_NAMES["anytone_csv"])
    roster = contact_files.read_roster_json(bundle_dir / FILE_NAMES["roster_json"])
    entries_by_format = {
        "tyt_csv": tyt,
        "anytone_csv": anytone.where(F.col("record_no") > 0),
        "roster_json": roster.withColumns(
            {"record_no": F.col("element_no"), "has_callsign": F.col("callsign") != ""}
        ),
    }
    summaries = (
        df.agg(
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("n_entries"),
            F.count_if("has_callsign").alias("n_with_callsign"),
            F.min_by("radio_id", "record_no").alias("first_radio_id"),
            F.max_by("radio_id", "record_no").alias("last_radio_id"),
        )
        for file_format, df in entries_by_format.items()
    )
    return reduce(lambda acc, summary: acc.union(summary), summaries)


def _numbered_roster(roster: DataFrame) -> DataFrame:
    public_roster = roster.select("radio_id", *CONTACT_DETAILS, "last_heard")
    return with_row_numbers(public_roster, recency_order(), "element_no")
