import pytest

from ordergate.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def documents(spark, shop_dir):
    return read_table(spark, shop_dir, "documents")


@pytest.fixture(scope="session")
def odd(spark):
    return table(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def nothing(spark):
    return table(spark, [])
