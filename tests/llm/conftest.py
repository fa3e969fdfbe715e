import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a small table from tuples; every test makes up its own texts."""
    return lambda schema, *values: spark.createDataFrame(list(values), schema)


@pytest.fixture
def scratch_table(spark):
    """Store a table and read it back."""
    from clickflow.sources import sinks

    return lambda table: sinks.write_mart(table, sinks.run_dir(spark, "test"))
