"""End-to-end CLI tests, from input files to published tables."""

from tests.support import column_of, csv_bytes, make_feed_df, feed_row, raw_row
from tillsift.cli import main
from tillsift.queries.index import QUERIES
from tillsift.retail.tables import LANDED, SEGMENTS
from tillsift.streaming.tables import SCORED

EXTRACT = [raw_row(f"T{n}", amount=str(n**3)) for n in range(1, 7)]


def test_commands_build_and_incrementally_update_layers(
    spark, warehouse, tmp_path, capsys
):
    csv_path = tmp_path / "extract.csv"
    feed_path = str(tmp_path / "feed")
    csv_path.write_bytes(csv_bytes(*EXTRACT))
    make_feed_df(spark, feed_row(1, "T7")).write.parquet(feed_path)
    for command, *arguments in [
        ["load", str(csv_path)],
        ["cleanse", "--layout", "month"],
        ["audit", "silver"],
        ["train"],
        ["score"],
        ["merge", feed_path],
        ["audit", "gold"],
        ["stream", "scoring", feed_path],
        ["show"],
        ["show", "--table", str(SEGMENTS)],
    ]:
        assert main([command, warehouse.root, *arguments]) == 0
    assert column_of(spark.table(str(SEGMENTS))) == [f"T{n}" for n in range(1, 8)]
    assert column_of(warehouse.read(SCORED)) == ["T7"]
    assert main(["--catalog-prefix", "copy_", "register", warehouse.root]) == 0
    assert spark.table(f"copy_{SEGMENTS}").count() == 7
    csv_path.write_bytes(csv_bytes(raw_row("T8")))
    assert main(["update", warehouse.root, str(csv_path)]) == 0
    assert spark.table(str(SEGMENTS)).count() == 8
    stdout = capsys.readouterr().out
    assert SEGMENTS.description in stdout and "|T7 " in stdout


def test_land_ingests_only_new_files(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for transaction_id in ("T1", "T2"):
        (landing_dir / f"{transaction_id}.csv").write_bytes(
            csv_bytes(raw_row(transaction_id))
        )
        assert main(["land", warehouse.root, str(landing_dir)]) == 0
        assert main(["compact", warehouse.root, str(LANDED)]) == 0
    assert column_of(warehouse.read(LANDED)) == ["T1", "T2"]


def test_failed_quality_gate_prints_error_and_exits_nonzero(
    warehouse, tmp_path, capsys
):
    csv_path = tmp_path / "extract.csv"
    csv_path.write_bytes(csv_bytes(*EXTRACT * 2))
    assert main(["refresh", warehouse.root, str(csv_path)]) == 1
    assert "bronze_source_contract failed: id_unique (6)" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, sample, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(["query", "bronze_profile", sample, "--output", str(tmp_path / "profile")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 1
