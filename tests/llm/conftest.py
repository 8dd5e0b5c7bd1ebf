"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Build a corpus with nulls, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    """Build an empty corpus."""
    return make_documents(spark, [])
