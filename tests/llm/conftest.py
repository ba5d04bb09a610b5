import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so operators use the same plans as on a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session
