import pytest

from tests.llm.corpus import make_edge_case_rows, write_documents


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the minimum cell size so a few hundred rows span several cells and IDs with tens of rows are hot keys."""
    monkeypatch.setattr("movescore.llm.positions.LEAST_ROWS_PER_CELL", 20)
