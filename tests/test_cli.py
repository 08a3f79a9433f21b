"""End-to-end CLI tests, from landed files to query results, using synthetic feed and user data."""

import json

import pytest

from radiolog import catalog
from radiolog.cli import main
from tests.builders import record, response, user


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with landed input files and a store refreshed from them."""
    base_dir = tmp_path_factory.mktemp("home")
    files = {
        "feed/cbridge=a.example/1704456000000.txt": response(
            7, [record()], [record(radio="1002")]
        ),
        "registry/snapshot=1704412800000/1.json": json.dumps(
            {"users": [user(1001, name="ann")]}
        ),
        "aliases.json": json.dumps([["Oregon 1", "Beaver"]]),
    }
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    options = [f"--{name}={base_dir / name}" for name in ("store", "feed", "registry")]
    assert main(["refresh", *options]) == 0
    return base_dir


@pytest.fixture
def run(home, capsys):
    def run_command(name: str, *options: str) -> list[dict]:
        capsys.readouterr()
        path_flag = "--data-dir" if name == "run" else "--store"
        assert main([name, f"{path_flag}={home / 'store'}", *options]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_lookup_commands(run):
    assert run("talkgroups", "--as-of=2024-01-06") == [
        {"last_heard": "2024-01-05T11:59:09.400Z", "n_calls": 1, "talkgroup": "Oregon"}
    ]
    assert len(run("calls", "--talkgroup=OREGON", "--as-of=2024-01-06")) == 1
    assert run("calls", "--since=1 hour", "--as-of=2024-01-06") == []
    assert run("calls-by-id", "--radio-id=1001")[0]["dest_group"] == "Oregon 1-3141"
    assert run("user", "--callsign=qa1aa") == run("user", "--radio-id=1001") != []
    assert run("roster")[0]["name"] == "ann"
    assert run("changes") == []
    assert run("cursors")[0]["update_number"] == 7


def test_load_commands_are_idempotent(run, home):
    assert run("ingest", f"--feed={home / 'feed'}") == []
    assert run("load-registry", f"--registry={home / 'registry'}") == []


def test_named_queries_run_against_store(run):
    assert run("run", "--query=peer_busy_time")[0]["busy_seconds"] == 2.5
    assert run("run", "--query=latest_calls", "--limit=1")[0]["callsign"] == "QA1AA"


def test_streams_consume_landed_files_and_store(run, home):
    run("follow", "--stream=active-calls", f"--feed={home / 'feed'}")
    assert run("live", "--stream=active-calls")[0]["radio_id"] == 1002
    run("follow", "--stream=registry", f"--registry={home / 'registry'}")
    run("follow", "--stream=heard-roster")
    run("compact")
    run("follow", "--stream=heard-roster")
    (radio,) = run("live", "--stream=heard-roster")
    assert (radio["callsign"], radio["n_calls"]) == ("QA1AA", 1)


def test_lists_all_queries_with_descriptions(spark, capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(catalog.discover_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["calls", "--since=soon", "--store"], "invalid look-back"),
        (["user", "--store"], "either --radio-id or --callsign"),
        (["follow", "--stream=feed", "--store"], "--feed is needed"),
        (["run", "--query=nothing", "--data-dir"], "no query named"),
        (
            ["run", "--query=reply_graph", "--limit=3", "--data-dir"],
            "does not take --limit",
        ),
    ],
)
def test_invalid_arguments_report_error(home, capsys, arguments, complaint):
    assert main([*arguments, str(home / "store")]) == 2
    assert complaint in capsys.readouterr().err


def test_missing_store_reports_error(home, capsys):
    assert main(["roster", f"--store={home / 'stoer'}"]) == 2
    assert "no store at" in capsys.readouterr().err
