import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from swathkit.session import build_session
from tests.support.rows import write_tables
from tests.support.scramble import fuzz_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn512m",
)


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which plans are checked",
    )
    parser.addoption(
        "--scramble",
        action="store_true",
        help="fill that data with nulls, clashes and odd values first",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, whose runtime is dominated by page allocation and code compilation.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("swathkit-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory) -> str:
    """Return a directory containing all input tables."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    if request.config.getoption("--scramble"):
        return write_tables(
            tmp_path_factory.mktemp("scrambled") / "input", fuzz_tables(folder)
        )
    return str(folder)


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: object) -> None:
            spark.conf.set(key, str(value))
            cleanup.callback(spark.conf.unset, key)

        yield set_conf


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows as input tables, leaves the other tables empty, and returns their directory."""
    folders = (tmp_path / f"input-{i}" for i in range(100))
    return lambda **rows_by_table: write_tables(next(folders), rows_by_table)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def remote(configure, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop can resolve, and only with the session's config."""
    cluster = f"cluster-{uuid.uuid4().hex}"
    configure(f"fs.viewfs.mounttable.{cluster}.link./store", tmp_path.as_uri())
    return f"viewfs://{cluster}/store"
