from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tests import datasets
from tests.support import OPAQUE_SCHEME


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and daylight saving time expose any time zone conversion.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Mount the local filesystem via ViewFs to simulate storage that only Spark can access.
            f"spark.hadoop.fs.viewfs.mounttable.{OPAQUE_SCHEME}.link./files": "file:///",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def plain_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(plain_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    datasets.write_dirty_tables(Path(plain_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(plain_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    datasets.write_empty_tables(Path(plain_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["plain", "rough", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of each sample data variant: unmodified, dirty and empty."""
    return request.getfixturevalue(f"{request.param}_dir")
