import pytest
from pyspark.sql import SparkSession
from shelfcast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> str:
    """Return the path to sample tables large enough to evaluate models and sketches."""
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small synthetic tables with nulls, ties and duplicates."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
