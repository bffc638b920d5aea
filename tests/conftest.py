import os
import re
from pathlib import Path

import pytest

from logloom.session import build_session
from tests.awkward import write_edge_case_tables, write_tables
from tests.plan_log import PlanLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **PlanLog.settings(tmp_path_factory.mktemp("events")),
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with the optimizing (C2) JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def plan_log(spark):
    return PlanLog(spark)


@pytest.fixture(autouse=True)
def no_plan_pairs_all_rows(request):
    """Fail if any executed plan has a Cartesian product, nested loop join or row-at-a-time Python UDF.

    This includes the plans for table writes, iterative jobs and streaming queries.
    """
    plan_log = (
        request.getfixturevalue("plan_log") if "spark" in request.fixturenames else None
    )
    yield
    for plan in plan_log.unchecked() if plan_log else ():
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
