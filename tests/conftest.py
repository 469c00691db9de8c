import os
from pathlib import Path

import pytest

from fleetgauge.session import build_session
from tests.awkward_data import generate_edge_case_rows, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session whose time zone has DST and a half-hour offset; neither may affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
