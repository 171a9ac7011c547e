"""Shared pytest fixtures for the Spark session and the fleet datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from heliofleet import build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import physical_plan

# Cartesian and nested loop joins, single-partition shuffles, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Exchange SinglePartition",
    "BatchEvalPython",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a daylight saving time zone, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def only_scalable_plans() -> Iterator[None]:
    """Reject unscalable operators in the plan of every ``write`` or ``toArrow`` call, including intermediate tables."""

    def with_plan_check(action: Callable) -> Callable:
        def check_and_run(df: DataFrame):
            plan = physical_plan(df)
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ], plan
            return action(df)

        return check_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        yield


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the path of a realistic fleet dataset."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Return the path of a realistic fleet dataset with three plants."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_fleet(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate the synthetic edge-case fleet dataset and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_fleet", "awkward_fleet"])
def any_fleet(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case fleet datasets."""
    return request.getfixturevalue(request.param)
