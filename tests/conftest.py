import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tallyline.session import build_session
    s = build_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g",
                             "spark.sql.execution.arrow.pyspark.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
