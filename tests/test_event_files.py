"""Event files on disk: numbered lines, the replay topic and the reach report."""

import glob
import json
import os
from collections import defaultdict

import pytest

from model import FIELDS, replay
from reachgraph.plans import event_files_job
from reachgraph.sources import files, line_topic, records
from reachgraph.sources.tables import read_chunk_lines


@pytest.fixture(scope="module")
def spool(spark, data_root, tmp_path_factory):
    """The stored lines, and a folder of real files with the same lines."""
    lines = read_chunk_lines(spark, f"{data_root}/odd")
    root = tmp_path_factory.mktemp("event files+more")
    rows = defaultdict(dict)
    for r in lines.collect():
        rows[r.path][r.line_no] = r.value
    for path, found in rows.items():
        os.makedirs(root / os.path.dirname(path), exist_ok=True)
        text = "\n".join(found[n] for n in sorted(found)) + ("" if len(found) % 2 and found[max(found)] else "\n")
        (root / path).write_bytes(text.encode())
    return lines, str(root), {(path, n): value for path, found in rows.items() for n, value in found.items()}


def test_lines_of_real_files(spark, spool):
    """Also when each file is read in several blocks."""
    _, root, want = spool
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        found = files.read_file_lines(spark, root)
        got = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert len(got) == len(want) and {(r.path, r.line_no): r.value for r in got} == want
    assert any(value.startswith("﻿") for value in want.values())


def test_marks_and_missing_newlines(spark, tmp_path):
    texts = {"x1.dat": b"\xef\xbb\xbfa\r\n\n b", "x2.dat": b"\xef\xbb\xbf\n", "x3.dat": b"a\n", "x4.dat": b"a", "x5.dat": b"", "y.txt": b"no\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text)
    got = sorted(tuple(r) for r in files.read_file_lines(spark, str(tmp_path), "x*.dat").collect())
    assert got == [("x1.dat", 1, "﻿a\r"), ("x1.dat", 2, ""), ("x1.dat", 3, " b"), ("x2.dat", 1, "﻿"), ("x3.dat", 1, "a"), ("x4.dat", 1, "a")]


def test_replay_keeps_every_line_in_order(spark, spool, tmp_path):
    lines, _, want = spool
    sink = str(tmp_path / "topic")
    line_topic.write_topic(line_topic.line_records(lines, "t", "k"), sink)
    order = sorted((k for k in want if k[0].split("/")[-1].startswith("x")), key=lambda k: (k[0].encode(), k[1]))
    sent = [r for part in sorted(glob.glob(f"{sink}/*.parquet")) for r in spark.read.parquet(part).collect()]
    assert [r.offset for r in sent] == list(range(len(order)))
    assert [bytes(r.value).decode() for r in sent] == [want[k] for k in order]
    assert {(r.topic, bytes(r.key), r.partition) for r in sent} == {("t", b"k", 0)}
    decoded = records.decode_event_records(records.from_topic(spark.read.parquet(sink)))
    assert decoded.count() == len(order) and decoded.filter("well_formed").count() > len(order) / 2


def events_of(lines, prefix):
    """Events of the files of one kind as plain Python reads them: the first line of each seq counts."""
    events = {}
    for (path, _), value in sorted(lines.items(), key=lambda item: (item[0][0].encode(), item[0][1])):
        name = path.split("/")[-1]
        if not (name.startswith(prefix) and name.endswith(".dat") and name[len(prefix):-4].isdigit()):
            continue
        try:
            event = json.loads(value.removeprefix("﻿").removesuffix("\r"))
        except ValueError:
            continue
        if isinstance(event, dict):
            kinds = {f: str if f in ("code", "name", "msg") else int for f in FIELDS}
            row = tuple(event.get(f) if type(event.get(f)) is kinds[f] else None for f in FIELDS)
            if row[0] is not None:
                events.setdefault(row[0], row)
    return list(events.values())


def test_report_from_files_and_from_stored_lines(spark, spool, tmp_path):
    lines, root, values = spool
    views, listed = replay(events_of(values, "x"))["views"], replay(events_of(values, "t"))["registry"]
    first, greatest = min(listed.values(), key=lambda t: t[3]), max((m.encode(), ts, i) for i, (m, ts, _, _) in listed.items())
    cut = (first[1] + greatest[1]) // 2
    seen = {msg: ([], set(), set()) for msg, *_ in listed.values()}
    for viewer, tweet, *_ in views:
        if tweet in listed:
            msg, ts, *_ = listed[tweet]
            seen[msg][0].append(viewer)
            seen[msg][1 if ts <= cut else 2].add(viewer)
    want = {}
    for msg, (all_views, one, two) in seen.items():
        exact, summed = len(set(all_views)), len(one) + len(two)
        want[msg] = (exact, len(all_views), len(one), len(two), 2 * abs(summed - exact) / (summed + exact) if summed else 0.0)
    for name, source in (("stored", lines), ("files", files.read_file_lines(spark, root, "[xt]*.dat"))):
        out = str(tmp_path / name)
        report = event_files_job.run(source, out).collect()
        assert len(report) == len(want) and {r.msg: tuple(r)[1:] for r in report} == want
        mean = spark.read.json(f"{out}/summary").first().mean_reach_error
        assert abs(mean - sum(w[4] for w in want.values()) / len(want)) < 1e-9
