import os
from pathlib import Path

import pytest

from chargeyard.queries.tables import warehouse_full_build
from chargeyard.session import start_session
from tests.unruly import generate_dirty_network


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Limit JIT compilation, which costs more than it saves on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return generate_dirty_network().write(tmp_path_factory.mktemp("unruly"))


def _build_warehouse_dir(spark, raw_dir: Path, warehouse_dir: Path) -> str:
    for table in raw_dir.glob("*.parquet"):
        (warehouse_dir / table.name).symlink_to(table)
    warehouse_full_build(spark, str(raw_dir), str(warehouse_dir))
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_dir, tmp_path_factory) -> str:
    """A folder with the sample dataset's raw tables and the warehouse built from them."""
    return _build_warehouse_dir(
        spark, sample_dir, tmp_path_factory.mktemp("sample_warehouse")
    )


@pytest.fixture(scope="session")
def unruly_warehouse(spark, unruly_dir, tmp_path_factory) -> str:
    """A folder with the dirty dataset's raw tables and the warehouse built from them."""
    return _build_warehouse_dir(
        spark, Path(unruly_dir), tmp_path_factory.mktemp("unruly_warehouse")
    )
