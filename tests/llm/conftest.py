import pytest

from tests.llm.support import EDGE_CASE_DOCS, write_documents


@pytest.fixture(params=["stored", "odd", "empty"])
def corpus(request, tmp_path) -> str:
    """Return the path to the stored, edge-case or empty corpus. The last two use large-input code paths."""
    if request.param == "stored":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_on_a_cluster")
    return write_documents(tmp_path, EDGE_CASE_DOCS if request.param == "odd" else [])
