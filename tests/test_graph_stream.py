"""The graph stream gives the batch answer for any split into micro-batches."""

import os
import time

import pyarrow.parquet as pq

from reachgraph.streaming import graph_stream


def split_records(src, out_dir, parts):
    table = pq.read_table(src).sort_by("record_offset")
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"records-{i:03d}.parquet")
        pq.write_table(piece, path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def views_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_over_many_batches(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "event_records.parquet")
    os.makedirs(tmp_path / "in")
    split_records(src, str(tmp_path / "in"), 4)
    stream = graph_stream.record_stream(spark, str(tmp_path / "in"), files_per_batch=1)
    handler = graph_stream.run_graph_stream(spark, stream, str(tmp_path / "state"),
                                            str(tmp_path / "ckpt"))
    assert handler.ledger.commits().count() == 4
    expected = views_of(graph_stream.batch_views(spark.read.parquet(src)))
    assert views_of(handler.views()) == expected
    reasons = {r.reason for r in handler.quarantine().collect()}
    assert reasons <= {"malformed", "no_seq", "late", "unknown_code", "missing_field"}


def test_stream_resumes_after_stop(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "event_records.parquet")
    os.makedirs(tmp_path / "all")
    paths = split_records(src, str(tmp_path / "all"), 3)
    os.makedirs(tmp_path / "in")
    for p in paths[:2]:
        os.link(p, tmp_path / "in" / os.path.basename(p))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream = graph_stream.record_stream(spark, str(tmp_path / "in"), files_per_batch=1)
    graph_stream.run_graph_stream(spark, stream, state, ckpt)
    os.link(paths[2], tmp_path / "in" / os.path.basename(paths[2]))
    stream = graph_stream.record_stream(spark, str(tmp_path / "in"), files_per_batch=1)
    handler = graph_stream.run_graph_stream(spark, stream, state, ckpt)
    expected = views_of(graph_stream.batch_views(spark.read.parquet(src)))
    assert views_of(handler.views()) == expected


def test_retried_batch_does_not_double(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "event_records.parquet")
    records = spark.read.parquet(src)
    handler = graph_stream.GraphStream(spark, str(tmp_path / "state"))
    handler.process(records, 0)
    handler.process(records, 0)
    expected = views_of(graph_stream.batch_views(records))
    assert views_of(handler.views()) == expected
