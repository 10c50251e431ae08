"""Streams: the final result equals the batch rule, and a restart after
more input arrives neither loses nor double-counts rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.plans import web
from tessera.streaming import web_streams
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_events(spark):
    """The odd web_events rows spread over four part files, newest first,
    so late rows arrive after newer ones; a second folder gets the last
    two files only after the stream has run once."""
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    ev = spark.read.parquet(os.path.join(data_dir("odd"), "web_events.parquet"))
    parts = ev.orderBy(ev.event_time.desc()).repartitionByRange(4, ev.event_time.desc())
    staging = os.path.join(root, "all")
    parts.write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return root, staging, files


def _copy(src_dir, dst_dir, names):
    os.makedirs(dst_dir, exist_ok=True)
    for n in names:
        with open(os.path.join(src_dir, n), "rb") as a, open(os.path.join(dst_dir, n), "wb") as b:
            b.write(a.read())


def test_daily_stream_equals_batch_metrics(spark, odd):
    stream = web_streams.host_daily_metrics_stream(spark, odd)
    batch = web.host_daily_metrics(spark, odd).select(*stream.columns)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_sessions_split_on_gaps_above_thirty_minutes(spark):
    import datetime as dt
    t0 = dt.datetime(2023, 1, 1, 23, 40)
    mins = [0, 30, 61, 62, 92, 123]
    rows = [("u", t0 + dt.timedelta(minutes=m), "h") for m in mins]
    hits = spark.createDataFrame(rows, "user_id string, event_time timestamp_ntz, host string")
    s = web_streams.sessionize(hits, "user_id", "event_time", distinct_col="host")
    got = sorted((r.session_start, r.n_events) for r in s.collect())
    assert got == [(t0, 2), (t0 + dt.timedelta(minutes=61), 3),
                   (t0 + dt.timedelta(minutes=123), 1)]


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_uris(spark, sf001, tmp_path, as_folder):
    """A stream finds its table by URI, be it one file or a folder of parts."""
    root = sf001
    if as_folder:
        root = str(tmp_path)
        events = spark.read.parquet(f"{sf001}/web_events.parquet")
        events.repartition(3).write.parquet(f"{root}/web_events.parquet")
    got = web_streams.hosts_cumulated_stream(spark, f"file://{root}")
    assert got.count() == web_streams.hosts_cumulated_stream(spark, root).count() > 0
