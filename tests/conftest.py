from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle

from foliolake.session import get_session
from foliolake.sources.lakehouse import Lakehouse

# Pickle by value: fake services defined in the tests run on executors, which cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules["tests"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a fractional-hour UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    """Provide an empty lakehouse whose path contains a space, to exercise path handling."""
    return Lakehouse(spark, str(tmp_path / "lake house"))


@pytest.fixture
def set_option(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
