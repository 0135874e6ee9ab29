import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rosterlens.operators import lookup
from rosterlens.session import checkpoint, get_session
from rosterlens.sources.tables import read_table
from tests.builders import make_edge_case_tables, write_tables


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark():
    """Create a session with AQE coalescing disabled so that tests cross partition boundaries."""
    session = get_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def staff(spark, small_dir):
    return read_table(spark, small_dir, "employees")


@pytest.fixture(scope="module")
def start_early(request):
    """Run the work for a module's selected tests in a thread pool, as each barely uses one core.

    ``task`` receives the values of the named test parameters; futures are keyed by those values.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(task, *param_names):
        selected_tests = [
            item for item in request.session.items if item.module is request.module
        ]
        cases = [
            tuple(item.callspec.params[name] for name in param_names)
            for item in selected_tests
        ]
        return {case: pool.submit(task, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_in_memory(configure, monkeypatch):
    """Disable broadcast joins so that every join takes the large-table code path."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def own_work_folder(spark, tmp_path_factory, monkeypatch):
    """Return a per-test directory for intermediate tables, seeded with a previous run's folder."""
    checkpoint(spark.range(1))
    shared_dir = tmp_path_factory.mktemp("shared")
    (shared_dir / "rosterlens" / "earlier").mkdir(parents=True)
    monkeypatch.setattr("rosterlens.session.shared_folder", lambda _: str(shared_dir))
    return shared_dir / "rosterlens"
