import pytest

from tests.llm.corpus import documents


@pytest.fixture
def no_documents(spark):
    return documents(spark, [], "lang string, source string")
