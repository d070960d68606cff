import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyard tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to the mid-sized sample tables (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tables(tmp_path):
    """Return a temporary path for input tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def out(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Redirect intermediate results to a per-test staging directory and return its path."""
    staging_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "tallyard.sources.folders.shared_folder", lambda spark: str(staging_dir)
    )
    return staging_dir


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing so that small inputs are spread over many tasks, as a large table would be."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )


@pytest.fixture(scope="session")
def _results_ahead():
    return {}


@pytest.fixture
def side_by_side(request, _results_ahead):
    """Compute results for all selected cases of a parametrized test concurrently and return the current case's.

    A job on small input leaves most cores idle, so running several concurrently greatly reduces test time.
    """

    def get_result(compute):
        if request.function not in _results_ahead:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                futures = {
                    case.nodeid: pool.submit(compute, **case.callspec.params)
                    for case in cases
                }
            _results_ahead[request.function] = futures
        return _results_ahead[request.function][request.node.nodeid].result()

    return get_result
