"""Edge-case and empty DataFrame fixtures that every corpus operator must handle."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def small_shuffles(few_tasks):
    """Use two shuffle partitions, which is enough for the small test corpora."""


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
