import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsieve.operators.slicing import MIN_SLICE_ROWS_SETTING
from cardsieve.session import build_session, scoped_settings
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a daylight saving time zone to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about 50,000 realistic transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys, so small tables exercise the skew-handling code paths."""
    with scoped_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
