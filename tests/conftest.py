import os
import tempfile

import pytest

from cinebias.session import build_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="cinebias-test-")
    session = build_session("local[4]", app_name="cinebias-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": shared,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_odd(data_dir):
    return os.path.join(data_dir, "odd")
