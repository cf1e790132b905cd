import os

import pytest

from shoptrail import build_session
from shoptrail.operators.slicing import MIN_SLICE_ROWS_SETTING
from shoptrail.sources import scratch
from tests.awkward import generate_edge_case_tables
from tests.support import LakeFixture, assert_scalable, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoptrail-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Slice even the smallest inputs so the tests cover the hot-key code path.
            MIN_SLICE_ROWS_SETTING: "1",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def intermediate_plans_are_checked():
    """Check intermediate plans for scalability, as materialization hides them from the final plan."""
    original_store = scratch._store

    def check_and_store(df, folder):
        assert_scalable(df)
        return original_store(df, folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_store", check_and_store)
        yield


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Record the physical plan of each scratch table written during the test."""
    original_store, plans = scratch._store, []

    def record_plan_and_store(df, folder):
        plans.append(get_physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_store", record_plan_and_store)
    return plans


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path) -> LakeFixture:
    return LakeFixture(tmp_path)
