import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from footfall.plans.warehouse import Warehouse
from footfall.session import get_spark_session
from footfall.sources.inputs import raw_events
from tests import made_up
from tests.support import QUERIES, Expected, exhaustive


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone far from UTC, so every test checks time zone independence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = get_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop() -> str:
    """Path to a realistic e-commerce dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=2)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    """Path to a small dataset with many nulls, ties, duplicates, rounding edges and a hot user."""
    return made_up.write_input_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Path to a dataset with filters, backlog and catalog, but no events."""
    empty_tables = {"raw_events": [], "late_events": [], "tracker_hits": []}
    tables = {**made_up.generate_messy_tables(seed=7), **empty_tables}
    return made_up.write_input_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module", params=["shop", "messy_shop", exhaustive("empty_shop")])
def data_dir(request) -> str:
    """Dataset path, parametrized over the three test datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(data_dir) -> Expected:
    return Expected(data_dir)


@pytest.fixture(scope="session")
def warehouse(spark, messy_shop, tmp_path_factory) -> Warehouse:
    """A warehouse built from ``messy_shop``. Tests must treat it as read-only."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return Warehouse(spark, folder).build(raw_events(spark, messy_shop))


@pytest.fixture(scope="session")
def answer(spark):
    """A function that submits a query on a dataset and returns a future, cached across tests."""
    pool = ThreadPoolExecutor(4)

    @cache
    def submit(query: str, folder: str):
        return pool.submit(lambda: QUERIES[query](spark, folder).toArrow())

    yield submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def started(request, answer, data_dir):
    """Run the queries of the module's selected tests concurrently, as each uses only one core."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["query"] for test in module_tests]
    return {name: answer(name, data_dir) for name in query_names}


@pytest.fixture
def result(started, query):
    """The result of running the test's ``query`` parameter on ``data_dir``."""
    return started[query].result()
