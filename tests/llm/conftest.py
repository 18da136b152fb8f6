import pytest

from dailydiff.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", shuffle_partitions=4, app_name="corpus-tests")
