from __future__ import annotations

import hypothesis
import pytest

from studytrail.llm.frames import BROADCAST_BYTES
from studytrail.session import settings

# Use deterministic examples and disable timing checks, since Spark can overload the machine.
hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with default settings and once with broadcast joins disabled."""
    no_broadcast_conf = {
        BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield
