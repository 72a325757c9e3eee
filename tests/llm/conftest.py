import pytest


@pytest.fixture(scope="session", autouse=True)
def few_partitions(spark):
    """The tables that these tests build are tiny."""
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")
