import os
from pathlib import Path

import pytest

from pricechain.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8, driver_memory="8g")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return str(data_dir / "sf0.001")
