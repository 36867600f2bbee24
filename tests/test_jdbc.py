import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from svcpulse import schemas
from svcpulse.operators import health
from svcpulse.sources.tables import read_jdbc_table, replace_jdbc_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:svcpulse{uuid.uuid4().hex[:8]};create=true"


def test_facts_from_a_database_and_summary_back(spark, url):
    ts = datetime(2026, 1, 1)
    rows = [(i, "a" if i % 3 else "b", ts, Decimal("10.00"), Decimal("20.00"), 100 + i, 5,
             Decimal("1.00")) for i in range(1, 31)]
    spark.createDataFrame(rows, schemas.SERVICE_METRICS).write.jdbc(
        url, "service_metrics", properties=DERBY)
    metrics = read_jdbc_table(spark, url, "service_metrics", DERBY, num_partitions=4)
    assert metrics.rdd.getNumPartitions() == 4
    incidents = spark.createDataFrame([], schemas.INCIDENTS)
    h = health.service_health(metrics, incidents)
    replace_jdbc_table(h, url, "service_health_summary", DERBY)
    replace_jdbc_table(h, url, "service_health_summary", DERBY)
    back = spark.read.jdbc(url, "service_health_summary", properties=DERBY)
    assert sorted(r["service_name"] for r in back.collect()) == ["a", "b"]
