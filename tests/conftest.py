import itertools
import os
from pathlib import Path

import pytest

from ordergate.plans.models import candidate_model, live_model, product_model
from ordergate.session import build_session
from ordergate.sources.store import Run
from tests.awkward_tables import write_edge_case_tables
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny plans, for which the JVM's optimising compiler is pure overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, shop_dir) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, Path(shop_dir) / "saved_models.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def live(spark, shop_dir):
    return live_model(spark, shop_dir)


@pytest.fixture(scope="session")
def candidate(spark, shop_dir):
    return candidate_model(spark, shop_dir)


@pytest.fixture(scope="session")
def product(spark, shop_dir):
    return product_model(spark, shop_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a job crash immediately before or after the n-th subsequent commit."""

    def inject_failure(commit_number: int, after: bool = False) -> None:
        original_commit = Run.commit
        counter = itertools.count(1)

        def failing_commit(run: Run, **summary) -> None:
            should_fail = next(counter) == commit_number
            if after or not should_fail:
                original_commit(run, **summary)
            if should_fail:
                raise Stopped

        monkeypatch.setattr(Run, "commit", failing_commit)

    return inject_failure
