"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.support import make_edge_case_documents, write_documents


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["tiny_tables", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
