import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from radiolog.jobs import exports, maintenance, refresh
from radiolog.operators.roster.contacts import format_contacts
from radiolog.sources import single_file
from radiolog.sources.files import Location
from radiolog.sources.store import Store
from tests import builders
from tests.builders import NOON, after_noon, call, calls, history, version
from tests.compare import collect_tuples, values
from tests.faults import stop


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    """Create a store with four synthetic radios: two contacts, one without a callsign and one unregistered."""
    store = Store(spark, tmp_path_factory.mktemp("store"))
    call_rows = [
        call(n, after_noon(microseconds=400_999) if n == 2 else NOON, radio_id=n)
        for n in range(5)
    ]
    maintenance.import_calls(calls(spark, *call_rows), store)
    history_df = history(
        spark,
        version(
            1,
            1,
            "qa1aa",
            name="mary-ANN",
            surname="vex",
            city=" st.myr\\",
            country="ÖSKLAND",
        ),
        version(2, 2, "QB2BB", city='a "b", c', state="", country="x\ny"),
        version(3, 3, ""),
    )
    maintenance.import_history(history_df, store)
    return store


def export_bytes(store: Store, file_format: str, output_dir: Path) -> bytes:
    output_file = output_dir / "export"
    output_file.write_text("an earlier, longer file " * 100)
    exports.export_file(store, file_format, str(output_file))
    assert [entry.name for entry in output_dir.iterdir()] == ["export"]
    return output_file.read_bytes()


def test_tyt_bytes(filled, tmp_path):
    assert export_bytes(filled, "tyt_csv", tmp_path).decode() == (
        '2,QB2BB,"","A ""B"", C","",,"X\nY"\n1,QA1AA,Mary-Ann, St.Myr\\,,,Öskland\n'
    )


def test_anytone_bytes(filled, tmp_path):
    assert export_bytes(filled, "anytone_csv", tmp_path).decode() == (
        "No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert\r\n"
        '1,2,QB2BB,"","A ""B"", C","","X\r\nY",,Private Call,None\r\n'
        "2,1,QA1AA,Mary-Ann, St.Myr\\,,Öskland,,Private Call,None\r\n"
    )


def test_roster_exports_as_single_json_array(filled, tmp_path):
    roster = json.loads(export_bytes(filled, "roster_json", tmp_path))
    assert [entry["radio_id"] for entry in roster] == [2, 1, 3, 4]
    assert list(roster[0].items()) == [
        ("radio_id", 2),
        ("callsign", "QB2BB"),
        ("name", None),
        ("city", 'a "b", c'),
        ("state", ""),
        ("country", "x\ny"),
        ("last_heard", "2024-01-05T12:00:00.400Z"),
    ]


def test_surname_initial_is_optional(filled):
    contacts = format_contacts(exports.read_roster(filled), surname_initial=True)
    assert sorted(values(contacts, "name")) == ["", "Mary-AnnV"]


def test_exports_bundle_from_empty_store(store):
    bundle_dir = Path(str(exports.export_bundle(store)))
    assert (bundle_dir / "contacts-tyt.csv").read_bytes() == b""
    assert (bundle_dir / "contacts-anytone.csv").read_bytes().count(b"\r\n") == 1
    assert (bundle_dir / "roster.json").read_bytes() == b"[]"


def test_bundles_get_unique_directories(filled):
    bundle_dirs = [exports.export_bundle(filled, now=NOON) for _ in range(2)]
    assert [bundle_dir.name for bundle_dir in bundle_dirs] == [
        "20240105T120000",
        "20240105T120001",
    ]
    assert sorted(collect_tuples(exports.describe_bundle(bundle_dirs[0]))) == [
        ("anytone_csv", 2, 2, 2, 1),
        ("roster_json", 4, 2, 2, 4),
        ("tyt_csv", 2, 2, 2, 1),
    ]


def test_export_bundle_preserves_unrelated_files(filled, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    (tmp_path / "roster.json").write_text("old")
    exports.export_bundle(filled, str(tmp_path))
    assert {file.name for file in tmp_path.iterdir()} == {
        "notes.txt",
        *exports.FILE_NAMES.values(),
    }
    assert len(json.loads((tmp_path / "roster.json").read_bytes())) == 4


def test_export_file_rejects_directory_path(filled, tmp_path):
    with pytest.raises(IsADirectoryError):
        exports.export_file(filled, "tyt_csv", str(tmp_path))


def test_initial_refresh_can_be_retried_after_interruption(spark, store, monkeypatch):
    payloads = builders.make_polls_df(
        spark, builders.poll(builders.response(1, [builders.record()]))
    )
    snapshot = builders.pages(spark, builders.page(1, NOON, builders.user(1001)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "load_registry", stop)
        refresh.refresh(payloads, snapshot, store)
    assert not store.exports.exists()

    bundle_dir = Path(str(refresh.refresh(payloads, snapshot, store)))
    assert (bundle_dir / "contacts-tyt.csv").read_text() == '1001,QA1AA,"",,,,\n'
    assert store.calls.read().count() == store.ingest_log.read().count() == 1


def test_single_file_round_trip_with_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    multiline_field = F.repeat(
        F.lit('""é\n'), (F.col("id") % 4 + (F.col("id") == 500).cast("int") * 400)
    )
    records = spark.range(1_000, numPartitions=12).select(
        F.format_string('%d,"%s"', "id", multiline_field)
    )
    output_file = Location(spark, tmp_path / "records.csv")
    single_file.write_lines(records, output_file)

    expected = [text for (text,) in collect_tuples(records)]
    assert (tmp_path / "records.csv").read_bytes().decode() == "".join(
        f"{t}\n" for t in expected
    )
    assert sorted(collect_tuples(single_file.read_csv_records(output_file))) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    "join",
    [single_file.copy_in_parallel, single_file.link_blocks, single_file.copy_in_turn],
)
def test_concatenates_part_files_in_given_order(spark, tmp_path, join):
    for name in "abc":
        (tmp_path / name).write_text(name * 3)
    output_file = Location(spark, tmp_path / "whole")
    output_file.fs = output_file.fs.getRawFileSystem()
    join([Location(spark, tmp_path / name) for name in "cab"], output_file)
    assert (tmp_path / "whole").read_text() == "cccaaabbb"
