from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from hazeline.execution import scratch_path, get_checkpoint_dir
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from tests.comparing import rows


def test_csv_round_trip_is_lossless(spark, out_dir):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        " padded\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        "#",
        "NA",
        "確認😷",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e22]
    df = spark.createDataFrame(
        [(t, n, t) for t in texts for n in numbers], "a string, n double, z string"
    )
    assert rows(OutputFolder(spark, out_dir).write_csv("table", df)) == rows(df)


def test_write_csv_respects_session_max_records_per_file(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    df = session.range(5, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    assert rows(OutputFolder(session, out_dir).write_csv("short", df)) == rows(df)
    assert len(list(Path(out_dir, "short").glob("*.csv"))) == 3


def test_empty_report_includes_header(spark, out_dir):
    OutputFolder(spark, out_dir).write_report("none", spark.range(5).filter("id > 9"))
    assert [
        part_file.read_text() for part_file in Path(out_dir, "none").glob("*.csv")
    ] == ["id\n"]


def test_output_folder_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/data"])
def test_output_paths_must_be_inside_output_folder(spark, out_dir, name):
    with pytest.raises(ValueError):
        OutputFolder(spark, out_dir).path(name)


def test_keyed_table_compacts_changes_into_snapshots(spark, out_dir):
    def make_batch(version: int):
        return spark.range(version, version + 2).selectExpr(
            "id", f"{version} AS written_by"
        )

    table = KeyedTable(
        OutputFolder(spark, out_dir).root / "table",
        make_batch(0).schema,
        ["id"],
        changes_per_snapshot=3,
    )
    assert rows(table.read()) == []
    for version in range(5):
        table.upsert(make_batch(version), table.next_version())
    table.upsert(make_batch(99), 4)

    assert Path(out_dir, "table/snapshots/version=2/_SUCCESS").exists()
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert rows(table.read(before=2)) == [(0, 0), (1, 1), (2, 1)]
    assert rows(table.read(matching=spark.range(2, 4))) == [(2, 2), (3, 3)]


def test_keyed_table_reads_and_rewrites_only_affected_month_partitions(spark, out_dir):
    year_df = spark.range(365).selectExpr(
        "'a' AS id", "date_add(DATE '2023-01-01', int(id)) AS day", "0 AS value"
    )
    table = KeyedTable(
        OutputFolder(spark, out_dir).root / "table",
        year_df.schema,
        ["id", "day"],
        changes_per_snapshot=2,
    )
    table.create(year_df)
    day_df = year_df.filter("day = '2023-03-05'")
    assert {
        Path(file).parent.name
        for file in table.read(matching=day_df.drop("value")).inputFiles()
    } == {"part=202303"}

    table.upsert(
        day_df.selectExpr("id", "day", "1 AS value"),
        1,
        deleting=year_df.filter("month(day) IN (3, 4)"),
    )
    expected = sorted(
        [*rows(year_df.filter("month(day) NOT IN (3, 4)")), ("a", date(2023, 3, 5), 1)]
    )
    assert rows(table.read()) == expected
    table.upsert(year_df.limit(0), 2)
    assert [
        partition.name
        for partition in Path(out_dir, "table/snapshots/version=2").glob("part=*")
    ] == ["part=202303"]
    assert rows(table.read()) == expected

    Path(out_dir, "table/snapshots/version=2/_parts.json").unlink()
    assert rows(table.read()) == expected


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "work").startswith(get_checkpoint_dir(spark))
    assert scratch_path(spark, "work") != scratch_path(spark, "work")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
