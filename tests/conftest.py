import os

import pytest

from clustermill.operators import cell_search, tiles
from clustermill.session import build_session
from tests.odd_rows import write_with_edge_case_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that query tests read",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(data_folder, tmp_path_factory) -> str:
    """Return a folder containing the ``data_folder`` tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(data_folder, folder)
    return str(folder)


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each search over tiles or stored blocks."""
    row_counts = []
    original_apply = tiles.apply_to_groups

    def apply_spy(df, keys, *args):
        if "_tile" in keys or "_block" in keys:
            row_counts.append(df.count())
        return original_apply(df, keys, *args)

    monkeypatch.setattr(tiles, "apply_to_groups", apply_spy)
    monkeypatch.setattr(cell_search, "apply_to_groups", apply_spy)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    return row_counts
