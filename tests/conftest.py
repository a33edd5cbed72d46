"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from coverline.cli import JOBS
from coverline.session import get_session
from tests.support import awkward
from tests.support.tables import collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the sample dataset: about 10,000 scrapes with matching pages, files and forecasts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write an edge-case dataset of a few small leagues that covers nearly every kind of invalid data."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def planted():
    """Generate synthetic examples with two features and labels that depend on them in known ways."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 9000))
    labels = {
        "line": 2 * a - b + noise,
        "win": (2 * a - b + noise > 0) * 1,
        "crossed": (a * b > 0) * 1,
        "step": np.sign(a),
    }
    return pd.DataFrame({"game_id": range(len(a)), "a": a, "b": b, **labels})


@pytest.fixture(scope="session")
def examples(spark, planted, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("planted") / "examples.parquet")
    planted.to_parquet(path)
    return spark.read.parquet(path).repartition(3, "game_id")


@pytest.fixture(scope="session")
def job_runs():
    return {}


@pytest.fixture
def result_of(request, spark, job_runs):
    """Return a function that gets a job's output rows, for tests parametrized by job ``name``.

    Small jobs leave most cores idle, so the first test case runs the jobs for all selected cases concurrently.
    """
    cases = [
        item
        for item in request.session.items
        if item.originalname == request.node.originalname
    ]

    def run_job(name, data_dir):
        return collect_rows(JOBS[name](spark, data_dir))

    def get_result(name, data_dir):
        if (name, data_dir) not in job_runs:
            with ThreadPoolExecutor(5) as pool:
                for job_name in {case.callspec.params["name"] for case in cases}:
                    job_runs[job_name, data_dir] = pool.submit(
                        run_job, job_name, data_dir
                    )
        return job_runs[name, data_dir].result()

    return get_result
