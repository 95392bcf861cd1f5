import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import unit_sheet, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseTransparentHugePages")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Avoid retaining hundreds of completed query plans on the small driver heap.
        .config("spark.sql.ui.retainedExecutions", "5")
        # Use a non-UTC zone: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        **dict.fromkeys(odd_tables.build_input_tables(), []),
        "unit_sheet": unit_sheet(["d_1"], []),
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def start_job(spark):
    """Return a function that submits a job to a thread pool and returns a future for its Arrow table.

    Each job runs once per input directory per session. On tiny inputs, Spark overhead dominates the runtime, so
    running jobs concurrently speeds up the suite considerably.
    """
    pool = ThreadPoolExecutor(max_workers=4)

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    yield cache(partial(pool.submit, run_job))
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result_of(start_job):
    """Return a function that gets a job's output for an input directory as a pandas DataFrame."""
    return lambda job, data_dir: start_job(job, data_dir).result().to_pandas()


@pytest.fixture
def job_result(request, start_job, job, folder):
    """Return the Arrow table for ``job`` on ``folder``, also submitting the test's other selected cases."""
    for item in request.session.items:
        if getattr(item, "function", None) is request.function:
            start_job(
                item.callspec.params["job"],
                request.getfixturevalue(item.callspec.params["folder"]),
            )
    return start_job(job, request.getfixturevalue(folder)).result()
