import pytest

from lanewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Simulate a host without a UTF-8 locale, where non-ASCII text must still be preserved.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def large_network_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate a very large road network.

    Its time zone differs from both UTC and the network's local time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session
