"""Decoding, file ingest, publishing, chunking and the CSV report, on made-up rows."""

import json

from pyspark.sql import functions as F

from logs import EDGE_LOG, log_df
from reachgraph.operators import text
from reachgraph.operators.events import order_events
from reachgraph.schema import EVENT_COLUMNS
from reachgraph.sources import files, publish, records


def test_decode_keeps_only_right_json_types(spark):
    # Payloads made up for the test, several deliberately broken.
    payloads = [
        b'{"seq": 1, "code": "user", "id": 5, "name": "a"}',
        b'{"seq": "2", "code": "user", "id": 5.0, "name": 7, "client": "x"}',
        b'{"seq": 3, "code": "tw', b"null", b"[1,2]", b"ping", b"", b'{"seq": 4,}',
        '{"seq": 5, "msg": "caf\\u00e9, \\"q\\""}'.encode(),
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)],
                               "record_offset long, payload binary")
    out = {r.record_offset: r for r in records.decode_event_records(df).collect()}
    assert out[0].well_formed and (out[0].seq, out[0].id, out[0].name) == (1, 5, "a")
    assert out[1].well_formed and (out[1].seq, out[1].id, out[1].name) == (None, None, None)
    assert out[1].code == "user"
    assert [out[i].well_formed for i in range(2, 8)] == [False] * 6
    assert out[8].msg == 'café, "q"'


def test_file_ingest_cleans_and_quarantines(spark):
    # Lines made up for the test, with a byte-order mark, a carriage return and a cut-off line.
    rows = [
        ("spool/b0/x0001.dat", 1, '﻿{"seq": 1, "code": "user", "id": 1, "name": "a"}\r'),
        ("spool/b0/x0001.dat", 2, "   "),
        ("spool/b0/x0001.dat", 3, '{"seq": 2, "code": "user"'),
        ("spool/b0/x0001.dat", 4, '{"seq": 3, "code": "user", "id": 2, "name": "b"}'),
        ("spool/b0/tweets.dat", 1, '{"seq": 9, "code": "tweet"}'),
        ("spool/b0/x01a.dat", 1, '{"seq": 8, "code": "user"}'),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    res = files.ingest_event_lines(lines, "x")
    assert sorted((r.line_no, r.seq) for r in res.events.collect()) == [(1, 1), (4, 3)]
    assert [(r.line_no, r.raw) for r in res.quarantine.collect()] == [
        (3, '{"seq": 2, "code": "user"')]
    c = res.counts.first()
    assert (c.read, c.skipped, c.rejected) == (4, 1, 1)
    assert files.ingest_event_lines(lines, "t").events.count() == 0


def test_publish_round_trip_and_order(spark, tmp_path):
    log = log_df(spark, EDGE_LOG + [EDGE_LOG[3]])
    recs = publish.event_records(log, "k")
    got = recs.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(EDGE_LOG) + 1))
    assert [r.seq for r in got] == sorted(r[0] for r in EDGE_LOG)
    for r, row in zip(got, sorted(EDGE_LOG)):
        decoded = json.loads(r.value)
        assert decoded == {c: v for c, v in zip(EVENT_COLUMNS, row) if v is not None}
    publish.publish_records(recs, str(tmp_path / "topic"), partitions=3)
    back = spark.read.json(str(tmp_path / "topic")).orderBy("seq")
    assert back.count() == len(EDGE_LOG)


def test_chunks_are_full_and_ordered(spark, tmp_path):
    chunks = publish.event_chunks(log_df(spark, EDGE_LOG), size=4, codes=["tweet", "user"])
    got = chunks.orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(got)))
    assert [r.chunk for r in got] == [p // 4 for p in range(len(got))]
    publish.write_chunks(chunks, str(tmp_path / "chunks"))
    back = spark.read.text(str(tmp_path / "chunks"))
    assert back.count() == len(got)


def test_order_events_numbers_by_time_and_kind(spark):
    rows = [(None if r[0] else None,) + r[1:] for r in EDGE_LOG]
    out = order_events(log_df(spark, [(i,) + r[1:] for i, r in enumerate(rows)])).collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))


def test_words_split_on_single_spaces(spark):
    lines = spark.createDataFrame([("a  b ",), ("",), ("A\tb",)], "value string")
    got = {r.word: r.n for r in text.word_counts(lines).collect()}
    assert got == {"a": 1, "": 3, "b": 1, "A\tb": 1}
    top = text.top_words(lines, 2).collect()
    assert [(r.rank, r.word) for r in top] == [(1, ""), (2, "A\tb")]


def test_published_log_can_be_compressed(spark, tmp_path):
    log = log_df(spark, EDGE_LOG + EDGE_LOG[:3])
    publish.publish_records(publish.event_records(log), str(tmp_path / "topic"), compression="gzip")
    assert list((tmp_path / "topic").glob("*/*.json.gz"))
    assert sorted(r.seq for r in spark.read.json(str(tmp_path / "topic")).collect()) == [r[0] for r in EDGE_LOG]
