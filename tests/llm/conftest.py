import pytest

from reelwise.cluster.settings import TASK_ROWS
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture
def tiny_tasks(spark):
    """Disable broadcasts and reduce the task size so that small inputs span many blocks, buckets, shards and waves."""
    with configured(spark, LARGE_SCALE_CONF | {TASK_ROWS: "3000"}):
        yield
