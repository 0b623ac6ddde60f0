from __future__ import annotations

import pytest

from brackish.session import build_session
from tests.helpers import TABLES, sample_dir, write_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Without Hadoop's native library, the default manager starts a process for every rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # Test jobs are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A time zone with DST exposes code that treats a local timestamp as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory, TABLES)
    return str(directory)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(directory, table, [])
    return str(directory)


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrize tests over realistic, edge-case and empty tables."""
    return request.getfixturevalue(request.param)
