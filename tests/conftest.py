"""Shared fixtures for the Spark session and input tables."""

import pytest

from clickrank.runtime import limits
from clickrank.runtime.session import start_session
from tests import support


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = start_session("clickrank-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    originals = {}

    def set_conf(key, value):
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_data_plans(configure):
    """Lower all size thresholds so that a few hundred rows trigger the large-data query plans."""
    configure(limits.BROADCAST_BYTES_CONF, 0)
    configure(limits.GROUP_ROWS_CONF, 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plans(request):
    """Run a test once with the default size thresholds and once with lowered ones."""
    if request.param == "large_data_plans":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables():
    return support.data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return support.data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return support.data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write synthetic tables with nulls, ties, duplicates, edge-case text and unexpected days."""
    targets = {
        "2023-05-14": ["a" * 32, "a" * 32, "b" * 32, "f" * 32],
        "2023-05-15": ["a" * 32, ' a,"b" '],
        "2023-05-16": [""],
        "2023-05-20": ["na"],
    }
    return support.write_tables(
        tmp_path_factory.mktemp("odd"),
        support.make_edge_case_impressions(900, support.LABELLED_DAYS, seed=1),
        support.make_edge_case_impressions(
            600, (*support.SCORING_DAYS, "2023-05-17"), seed=2
        ),
        targets,
    )
