from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from chargeyard.plans.steps import run_each
from chargeyard.sources.files import Journal, Location
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.raw import SCHEMAS, STATIONS, RawTables
from chargeyard.sources.registry import load_registry, write_registry_csv
from chargeyard.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from chargeyard.sources.table import AppendTable, Table
from tests.records import arrow_table, july_time, station
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    stopping_before_publishing,
    values,
)

ROW_SCHEMA = "name string, time timestamp_ntz, n int"
FIRST = july_time("10:00", day=1)
SECOND = july_time("10:00", day=2)
STORED_ROWS = [("a", FIRST, 1), ("b", SECOND, 2), (None, None, 3)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(Location(spark, tmp_path / "table"), ["name", "time"], "time")
    table.replace(create_local_df(spark, STORED_ROWS, ROW_SCHEMA))
    return table


def test_merge_upserts_and_matches_null_keys(spark, table):
    before_df = table.read()
    table.merge(
        create_local_df(
            spark, [("b", SECOND, 2), ("c", SECOND, 4), (None, None, 5)], ROW_SCHEMA
        )
    )
    assert set(values(table.read(with_load_no=True), "name", "n", "load_no")) == {
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 4, 2),
        (None, 5, 2),
    }
    assert set(values(before_df)) == set(STORED_ROWS)
    assert set(before_df.inputFiles()) < set(table.read().inputFiles())
    assert sorted(values(table.changes(), "n")) == [3, 4, 5]

    merged = table.read(with_load_no=True).toArrow()
    table.compact()
    assert_same_rows(table.read(with_load_no=True), merged)
    superseded_paths = [path for path in table.superseded_paths() if "period=" in path]
    assert len(superseded_paths) == 2
    assert not any(
        path in file for path in superseded_paths for file in table.read().inputFiles()
    )


def test_merge_deletes_in_scope_rows_missing_from_source(spark, table):
    source_df = create_local_df(spark, [("c", SECOND, 4)], ROW_SCHEMA)
    table.merge(source_df, periods=table.periods, within=lambda df: df.filter("n > 1"))
    assert set(values(table.read(), "name")) == {"a", "c"}


def test_repeated_merges_keep_file_count_and_journal_bounded(spark, table, monkeypatch):
    monkeypatch.setattr("chargeyard.sources.table.MAX_PARTS", 3)
    monkeypatch.setattr(Journal, "KEPT_ENTRIES", 2)
    earlier_run_dir = Path(table.location.path) / "write=of-an-earlier-run"
    earlier_run_dir.mkdir()
    for n in range(2, 10):
        table.merge(create_local_df(spark, [("a", FIRST, n)], ROW_SCHEMA))
    assert set(values(table.read())) == {("a", FIRST, 9), *STORED_ROWS[1:]}
    assert len((table.location / "_journal").names()) == 2
    assert len(table.location.names()) <= 8 and earlier_run_dir.exists()


def test_merge_can_delete_all_rows_in_partition(spark, table):
    tombstones = [("b", SECOND, 0, True), ("z", FIRST, 0, True)]
    deletes_df = create_local_df(spark, tombstones, f"{ROW_SCHEMA}, x boolean")
    table.merge(deletes_df, delete_when="x")
    assert set(values(table.read())) == {STORED_ROWS[0], STORED_ROWS[2]}


def test_merge_rejects_duplicate_keys(spark, table):
    with pytest.raises(Exception, match="holds a key twice"):
        table.merge(
            create_local_df(spark, [("c", FIRST, 1), ("c", FIRST, 2)], ROW_SCHEMA)
        )
    assert set(values(table.read())) == set(STORED_ROWS)


def test_merge_rejects_rows_outside_specified_periods(spark, table):
    with pytest.raises(ValueError, match="outside the periods"):
        table.merge(
            create_local_df(spark, [("c", FIRST, 1)], ROW_SCHEMA),
            periods={max(table.periods)},
        )


def test_interrupted_write_leaves_table_unchanged(spark, table):
    with stopping_before_publishing("table"), pytest.raises(SimulatedCrash):
        table.replace(create_local_df(spark, [], ROW_SCHEMA))
    assert set(values(Table(table.location, table.key, "time").read())) == set(
        STORED_ROWS
    )


def test_journal_detects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(Location(spark, tmp_path))
    second_writer = Journal(Location(spark, tmp_path))
    first_writer.add({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "second"})


def test_batch_append_is_idempotent_across_retries(spark, tmp_path):
    log = AppendTable(Location(spark, tmp_path / "log"))
    df = create_local_df(spark, STORED_ROWS, ROW_SCHEMA)
    with stopping_before_publishing("log"), pytest.raises(SimulatedCrash):
        log.append(df, 1)
    for batch_id in (1, 1, 2):
        log.append(df, batch_id)
    assert log.read().count() == 6


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_each(spark, materialize, [spark.range(3)])
    assert not any(Location(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_registry_round_trips_through_csv(spark, tmp_path: Path):
    names = [
        'a, "b"',
        "line\nbreak",
        "crlf\r\nend\r",
        "back\\",
        '\\"',
        " 充電所 ",
        "#1",
        '""',
        None,
    ]
    rows = [
        station(
            f"#{n}",
            1 / 3,
            None,
            station_name=name,
            zip_code="01234",
            install_date=date.max,
        )
        for n, name in enumerate(names)
    ]
    source = arrow_table(STATIONS, [*rows, station("blank", city="")])
    write_registry_csv(
        spark.createDataFrame(source, SCHEMAS[STATIONS]), str(tmp_path / "csv")
    )
    for _ in range(2):
        load_registry(spark, str(tmp_path / "csv"), str(tmp_path / "raw"))
    expected = arrow_table(STATIONS, [*rows, station("blank", city=None)])
    assert_same_rows(
        RawTables(spark, tmp_path / "raw")[STATIONS], expected, tolerance=0
    )
