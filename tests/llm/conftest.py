"""Fixtures for the corpus operators."""

import pytest

from tests.llm.made_up import documents


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
