"""Fixtures for the corpus operators."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpora.make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
