"""Event-level and text queries against their expected-result SQL in DuckDB."""

import os

import duckdb
import pytest

from reachgraph.operators import events, text
from reachgraph.plans import graph_queries as gq
from reachgraph.plans import io_queries as io

CASES = [
    ("event_counts", gq.event_counts, events.EVENT_COUNTS_SQL),
    ("duplicate_ids", gq.duplicate_ids, events.DUPLICATE_IDS_SQL),
    ("tweet_events", gq.tweet_events, events.TWEET_EVENTS_SQL),
    ("late_events", gq.late_events, events.LATE_EVENTS_SQL),
    ("route_events", gq.route_events, events.ROUTE_EVENTS_SQL),
    ("line_counts", io.line_counts, text.LINE_COUNTS_SQL),
    ("word_counts", io.word_counts, text.WORD_COUNTS_SQL),
]


def normalise(rows):
    return sorted((tuple("<null>" if v is None else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name, query, sql):
    sf = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("event_log", "chunk_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(sf, table + '.parquet')}')")
    expected = normalise(con.execute(sql).fetchall())
    got = normalise(tuple(r) for r in query(spark, sf).collect())
    assert got == expected
