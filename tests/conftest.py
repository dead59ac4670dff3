import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    import tempfile

    warehouse = tempfile.mkdtemp(prefix="tidewater-warehouse-")
    session = build_session(
        "local[8]", "tidewater-tests", **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": warehouse}
    )
    yield session
    session.stop()
