"""Published messages parsed with Python's json, against the source rows."""

import json
import math
import re

import pyarrow.parquet as pq

from fareway.plans import streams

TIME_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?$")


def test_published_values_match_source_rows(spark, odd):
    rows = pq.read_table(f"{odd}/trip_source.parquet").to_pylist()
    published = {r["trip_id"]: r for r in streams.publish_trips(spark, odd).collect()}
    assert sorted(published) == list(range(1, len(rows) + 1))
    for position, src in enumerate(rows, start=1):
        msg = published[position]
        assert msg["key"] == str(position)
        value = json.loads(msg["value"])
        assert set(value) == set(src) | {"trip_id"} and value["trip_id"] == position
        for name, expected in src.items():
            got = value[name]
            if name.startswith("tpep_"):
                if expected is None:
                    assert got is None
                    continue
                assert TIME_TEXT.match(got), got
                text = expected.strftime("%Y-%m-%d %H:%M:%S")
                if expected.microsecond:
                    text += f".{expected.microsecond:06d}"
                assert got == text
            elif isinstance(expected, float) and math.isnan(expected):
                assert got is None
            else:
                assert got == expected and type(got) is type(expected) or (
                    isinstance(expected, float) and isinstance(got, (int, float)) and float(got) == expected
                ), (name, got, expected)
