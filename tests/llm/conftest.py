import pytest

from brandpulse.llm.workers import share_import_path


@pytest.fixture(autouse=True, scope="session")
def importable_in_workers(spark):
    share_import_path(spark)
