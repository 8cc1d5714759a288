"""The offset ledger: resume positions, the change signal and advancing."""

from __future__ import annotations

import datetime as dt
import json

from ratingflow.operators import audit

LEDGER = "topic string, partition int, offset long"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_offset_gaps_across_buckets(spark):
    offsets = [0, 1, 2, 5, 6, 10, 11, 30]
    log = spark.createDataFrame([("rating", "x", 0, o, T0) for o in offsets],
                                "topic string, value string, partition int, offset long, "
                                "timestamp timestamp")
    for size in (1, 4, 1000):
        got = sorted((r.gap_start, r.gap_end, r.missing)
                     for r in audit.offset_gaps(log, bucket_size=size).collect())
        assert got == [(3, 4, 2), (7, 9, 3), (12, 29, 18)], size
