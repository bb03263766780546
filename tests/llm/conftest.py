"""Corpus fixtures shared by the LLM job tests."""

import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(1, 1), (2, 0), (4, None), (9, 1), (9, 0), (10, 0), (None, 1), (404, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
