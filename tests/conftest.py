from __future__ import annotations

import os
from pathlib import Path

import pytest

from dealcast.schema import TABLES
from dealcast.session import start_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import write_source


def tables_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "dealcast tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a zone with daylight saving time, since results must be time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Source tables with enough rows to train the models."""
    return tables_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_source(folder, table, [])
    return str(folder)
