"""Kafka source options, record decoding and the folder-backed publish path."""

from __future__ import annotations

import datetime as dt
import json

from clicklens.session import run_folder
from clicklens.sinks import topics as topic_sink
from tests.compare import bag


def test_folder_publish_round_trip_is_exact(spark):
    recs = spark.createDataFrame([("ann", "ann, /cart, 1"), (None, ", /x, "),
                                  ("ann", "ann, /cart, 1"), ("数据", "")],
                                 "key string, value string")
    path = run_folder(spark, "topic-round-trip")
    topic_sink.publish_to_folder(recs, path)
    assert bag(topic_sink.read_published(spark, path).collect()) == bag(recs.collect())
