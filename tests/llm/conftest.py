import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Use few partitions and small Arrow batches so small inputs cross the boundaries of both."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session
