"""Fixtures for the text operator tests."""

import pytest

from tripmart.llm.execution import BROADCAST_LIMIT_CONF


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with the default broadcast limit, then with a zero limit to use shuffle joins."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_LIMIT_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_CONF)


@pytest.fixture(scope="session")
def documents(spark, typical_data):
    return spark.read.parquet(f"{typical_data}/documents.parquet")


@pytest.fixture(scope="session")
def typical_texts(documents) -> dict[int, str]:
    return dict(documents.select("doc_id", "text").collect())
