import os
import time
from pathlib import Path

import pytest

from tests.samples import generate_edge_case_tables, write_extract
from tillhouse.operators.timeline import HOT_KEY_ROWS_SETTING
from tillhouse.session import build_session, scoped_settings
from tillhouse.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts naive datetimes using the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "tillhouse tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.mktemp("default-warehouse")
            ),
            # File listing and codegen would otherwise dominate the runtime on inputs this small.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample extracts.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling plans."""
    with scoped_settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        yield
