"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from holdfast.ml.learners import Boosting
from holdfast.plans.preparation import prepare_matrices
from holdfast.plans.training import train
from holdfast.session import build_session
from holdfast.sources.run_store import RunStore
from holdfast.sources.tables import table_path
from tests.odd_tables import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force small tables through the code paths used for large tables."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("holdfast.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("holdfast.operators.joins._HOT_KEY_SAMPLE", 0.2)
    monkeypatch.setattr("holdfast.operators.quantiles.CELLS_PER_ZOOM", 4)
    monkeypatch.setattr("holdfast.operators.sampling.COPIES_PER_CHUNK", 7)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def prepared(spark, small_dir, tmp_path_factory):
    """Run the preprocessing job on the small dataset and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare_matrices(spark, table_path(small_dir, "customer_churn"), output_dir)
    return output_dir


@pytest.fixture(scope="session")
def model_folder(spark, prepared, tmp_path_factory):
    """Train a small boosted model and return its path, for tests that need a saved model."""
    output_dir = tmp_path_factory.mktemp("trained")
    with RunStore(spark, str(output_dir / "runs")).start_run("training") as run:
        train(spark, prepared, str(output_dir / "model"), run, Boosting(n_estimators=4))
    return str(output_dir / "model")
