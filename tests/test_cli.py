"""Test the CLI commands against synthetic input files."""

from pathlib import Path

import pytest

from quotacast.cli import main
from quotacast.sources.database import embedded_database
from quotacast.sources.tables import GOAL_TABLE, HISTORY_TABLE, Inputs
from tests.awkward_tables import GOAL_HEADER, HEADER

MONTH_HEADERS = ",".join(
    f"Rev_{year}_{month}" for year in (2016, 2017) for month in range(1, 13)
)


@pytest.fixture
def history_csv(tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        f"{HEADER},{MONTH_HEADERS}\nNorth,1,Acme,Retail,Small,Core,Cloud{',10' * 21},13,13,13\n"
    )
    return str(path)


def parse_stdout(capsys):
    return dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())


def target_sum(spark, report_path):
    targets = spark.read.csv(
        report_path, header=True, inferSchema=True, multiLine=True, escape='"'
    ).toPandas()
    return (
        targets[(targets.Region == "North") & (targets.BU == "Cloud")]
        .filter(like="Rev_")
        .to_numpy()
        .sum()
    )


def test_plan_from_csv_files(spark, history_csv, tmp_path, capsys):
    (tmp_path / "goals.csv").write_text(f"{GOAL_HEADER}\nNorth,Cloud,1200")
    main(
        [
            "plan",
            "--history-csv",
            history_csv,
            "--goal-csv",
            str(tmp_path / "goals.csv"),
            "-d",
            str(tmp_path),
            "-m",
            "w",
        ]
    )
    paths = parse_stdout(capsys)
    assert Path(paths["forecast"]).parent == tmp_path and paths[
        "adjusted forecast"
    ].endswith("_scenario4")
    assert target_sum(spark, paths["adjusted forecast"]) == pytest.approx(1200)


def test_plan_and_ingest_with_database(
    spark, awkward_dir, history_csv, tmp_path, capsys, settings
):
    inputs = Inputs(spark, awkward_dir)
    with embedded_database(spark) as database:
        for table in (
            HISTORY_TABLE,
            GOAL_TABLE,
            "dim_bu",
            "dim_region",
            "dim_bu_region",
        ):
            database.append(table, inputs.table(table))
        database.append("product", inputs.table("dim_product"))
        settings({"spark.quotacast.jdbc.url": database.url})

        main(["plan", "-d", str(tmp_path)])
        assert target_sum(
            spark, parse_stdout(capsys)["adjusted forecast"]
        ) == pytest.approx(9000.01)
        override_args = [
            "--table",
            "dim_product=product",
            "--table",
            "revenue_facts=revenue",
            "--date-column",
            "date",
        ]
        main(["ingest", history_csv, *override_args])
        assert database.read("revenue").groupBy().sum("revenue").first()[0] == 249.0
        stored = database.read("revenue").where("year(date) = 2017")
        assert stored.groupBy("product_id", "bu_region_id").sum(
            "revenue"
        ).collect() == [(1, 1, 129.0)]


def test_query_binds_parameters(spark, awkward_dir, capsys):
    main(
        [
            "query",
            "SELECT count(*) * 111 AS goals FROM total_number WHERE bu = ?;",
            "Fading",
            "--data",
            awkward_dir,
        ]
    )
    assert "111" in capsys.readouterr().out


@pytest.mark.parametrize("trial", [[], ["--first", "1"]])
def test_backtest_prints_total_error_per_method(spark, history_csv, capsys, trial):
    main(["backtest", history_csv, *trial])
    assert parse_stdout(capsys) == {
        "Holt-Linear": "3.000000",
        "Holt-Winters": "3.000000",
    }


def test_run_executes_listed_job(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "history_quality_profile" in parse_stdout(capsys)
    main(
        [
            "run",
            "history_quality_profile",
            "--data",
            awkward_dir,
            "--months",
            "6",
            "--result",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 6


@pytest.mark.parametrize("arguments", [["plan", "-m", "x"], ["plan"]])
def test_exits_on_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
