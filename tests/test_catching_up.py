"""Streams that catch up with a long topic, and the record of their micro-batches."""

import pytest

from fareway.plans import streams
from fareway.sources import topic
from fareway.sources.tables import read_table


def test_a_long_topic_takes_few_micro_batches(spark, odd, tmp_path):
    folder = str(tmp_path / "topic")
    topic.load_snapshot(read_table(spark, odd, "trip_messages").limit(1000), folder, segment_rows=10)
    assert 20 <= topic.catch_up_segments(spark, folder) <= 25
    assert topic.catch_up_segments(spark, folder, least=50) == 50


def test_a_micro_batch_stays_bounded(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(topic, "CATCH_UP_SEGMENTS", 12)
    folder = str(tmp_path / "topic")
    topic.load_snapshot(read_table(spark, odd, "trip_messages").limit(1000), folder, segment_rows=10)
    assert topic.catch_up_segments(spark, folder) == 12
