import pytest

from movescore.models.forests import load_forests
from tests import odd_tables
from tests.builders import forest_nodes, make_df
from tests.support import data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    return create_local_session(**spark_conf)


@pytest.fixture(autouse=True)
def spread_small_tables(monkeypatch):
    """Lower the thresholds so that small test tables exercise range partitioning and hot-key detection."""
    monkeypatch.setattr("movescore.operators.ranking.LEAST_ROWS_PER_RANGE", 20)
    monkeypatch.setattr("movescore.operators.skew.LEAST_HOT_ROWS", 10)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def forests(spark):
    """Build single-tree forests for three networks that predict 0.9 if distance <= 100 and 0.25 otherwise."""
    trees = {1: ("distance", 100.0, (1, 9), (3, 1))}
    return load_forests(
        make_df(
            spark,
            "forest_nodes",
            forest_nodes(dict.fromkeys(["ambient", "frozen", "npw"], trees)),
        )
    )
