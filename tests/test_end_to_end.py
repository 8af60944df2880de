"""From saved chart responses to the dashboard's series, through the topic and the
stream ingest, and the top-k's independence from partitioning."""

from __future__ import annotations

import json
import os

from tests.conftest import data_dir
from tests.reference import bag
from trendfeed.operators import ingest, reports, responses
from trendfeed.plans.tables import observations, polls


def test_top_k_does_not_depend_on_partitioning(spark):
    table = observations(spark, data_dir("odd"))
    pages = [bag(reports.latest(table.repartition(n)).collect()) for n in (1, 3, 17)]
    assert pages[0] == pages[1] == pages[2]
    messages = ingest.ingest_messages(spark.read.parquet(os.path.join(data_dir("odd"), "trend_messages.parquet")))
    assert bag(reports.latest(messages.repartition(5)).collect()) == bag(reports.latest(messages.coalesce(1)).collect())
