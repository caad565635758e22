"""Tests for the CLI and its settings file."""

import pytest

from holdfast.cli import main
from holdfast.plans.reporting import Edition
from holdfast.settings import Settings
from holdfast.sources.tables import table_path
from tests.odd_tables import HEADER, make_csv_line

SETTINGS_TOML = """
experiment = "nightly"
query = "SELECT age FROM customer_churn WHERE customer_id = 8"

[csv]
delimiter = ";"

[roles]
categorical = ["gender"]

[boosting]
n_estimators = 1

[search]
draws = 2
space = { learning_rate = [0.1, 0.2, 0.3] }

[database]
connections = 2
"""


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(SETTINGS_TOML)
    return path


@pytest.fixture
def run(spark, settings_file, capsys):
    def run_job(job, **paths):
        options = [
            f"--{name.replace('_', '-')}={value}" for name, value in paths.items()
        ]
        main([job, *options, f"--settings={settings_file}"])
        return capsys.readouterr().out

    return run_job


def test_settings_override_only_specified_keys(settings_file):
    settings = Settings.read(settings_file)
    assert (settings.boosting.n_estimators, settings.boosting.learning_rate) == (
        1,
        0.05,
    )
    assert (
        settings.roles.categorical == ("gender",)
        and len(settings.search.candidates()) == 2
    )


def test_unknown_setting_raises_error(settings_file):
    settings_file.write_text("[boosting]\nlearning_rte = 1")
    with pytest.raises(TypeError, match="learning_rte"):
        Settings.read(settings_file)


def test_jobs_read_upstream_output_directories(run, odd_dir, tmp_path):
    prepared_dir = tmp_path / "prepared"
    model_dir = tmp_path / "model"
    runs_dir = tmp_path / "runs"
    run("prepare", customers=table_path(odd_dir, "customer_churn"), output=prepared_dir)
    run("train", prepared=prepared_dir, model=model_dir, runs=runs_dir)
    assert "auc" in run(
        "evaluate",
        model=model_dir,
        prepared=prepared_dir,
        runs=runs_dir,
        output=tmp_path / "test",
    )
    assert run("history", runs=runs_dir).count("FINISHED") == 2
    new_customers_path = table_path(odd_dir, "new_customers")
    assert "probability" in run(
        "score", model=model_dir, new_customers=new_customers_path, output=tmp_path
    )


def test_reads_extracts_and_reports_from_directories(spark, run, odd_dir, tmp_path):
    for dir_name in ("extracts", "sql"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "extracts" / "a.csv").write_text(
        f"{HEADER}\n{make_csv_line(4711)}".replace(",", ";")
    )
    (tmp_path / "sql" / "one customer.sql").write_text(
        "SELECT *\nFROM customer_churn WHERE customer_id = 1;\n"
    )
    (tmp_path / "sql" / "_blank.sql").touch()
    assert "4711" in run(
        "clean", extracts=tmp_path / "extracts", output=tmp_path / "clean"
    )
    customers_path = table_path(odd_dir, "customer_churn")
    run(
        "report-folder",
        sql_folder=tmp_path / "sql",
        customers=customers_path,
        output=tmp_path / "reports",
    )
    edition = Edition.current(spark, str(tmp_path / "reports"))
    assert edition.result("one customer.sql").count() == 1
    assert edition.status().filter("status = 'error'").first().report == "_blank.sql"


def test_fetch_uses_configured_query_and_database(spark, run, odd_dir, tmp_path):
    run("load", customers=table_path(odd_dir, "customer_churn"))
    run("fetch", output=tmp_path)
    fetched_df = spark.read.parquet(str(tmp_path / "customer_churn"))
    assert (fetched_df.columns, fetched_df.count()) == (["age"], 3)
