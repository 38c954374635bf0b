import os
from pathlib import Path

import pytest

from aidmatch.session import get_session
from aidmatch.sources.folder import TABLES
from aidmatch.sources.scratch import release_scratch
from tests import awkward
from tests.build import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and a March DST transition to catch any step that does not use UTC.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    session = get_session("local[*]", settings)
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds one month of realistic traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write an edge-case dataset with a few hundred rows per table and return its directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_settings = {}

    def set_config(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_config
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
