import contextlib
import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tonemill.session import build_session, preferring


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and workers that cannot import the package.

    Neither should affect results. Failed tasks are retried, as on a cluster.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with contextlib.chdir(work_dir):
        session = build_session("tonemill tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def code_generation(request, spark):
    """Disable codegen unless the test uses the exported tables: on a few rows, compiling takes longer than running."""
    no_codegen_conf = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    uses_exported_tables = (
        "data_dir" in request.fixturenames or "data_dir" in request.node.name
    )
    with preferring(spark, {} if uses_exported_tables else no_codegen_conf):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the exported tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]).resolve() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Create a temporary directory with a space in its name to exercise URI encoding."""
    path = tmp_path / "work area"
    path.mkdir()
    return str(path)
