import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.session import build_session
from invoice_chaser.sources.inputs import InputFolder
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import FoldersByDay, Table
from tests import knotty
from tests.plans import physical_plan
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def knotty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables dominated by duplicates, conflicting rows and key collisions."""
    return write_tables(tmp_path_factory.mktemp("knotty"), **knotty.generate_tables())


@pytest.fixture
def make_inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., InputFolder]:
    """Return a factory that writes raw rows, keyed by table name, to an `InputFolder`."""
    return lambda **tables: InputFolder(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def ask(
    spark: SparkSession, make_inputs: Callable[..., InputFolder]
) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on raw rows, keyed by table name, and collects the result."""
    return lambda query, **tables: list(
        map(tuple, query(spark, make_inputs(**tables).folder).collect())
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def watch_writes(monkeypatch: pytest.MonkeyPatch) -> Callable[[Table], list[str]]:
    """Return a function that spies on a table, recording the physical plan of each staged write in a list."""

    def capture_plans(table: Table) -> list[str]:
        plans, original_stage = [], table.stage

        def stage_spy(df: DataFrame, *args, **kwargs) -> FoldersByDay:
            plans.append(physical_plan(df))
            return original_stage(df, *args, **kwargs)

        monkeypatch.setattr(table, "stage", stage_spy)
        return plans

    return capture_plans
