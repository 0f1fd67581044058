"""Events must not vanish between text, records and files."""

from pyspark.sql import functions as F

from reachgraph.functions.decode import is_object, parse_variant
from reachgraph.operators import events
from reachgraph.sources import publish


def test_only_one_whole_object_is_an_event(spark):
    # Made-up payloads; the last one ends in a byte that UTF-8 never has.
    texts = [b'{"seq":1}', b' {"seq":1} ', b'{"seq":1}{"seq":2}', b'{"seq":1} xyz', b'{"seq":1},"x":2', b"[1,2]", b"", None,
             b'{"name":"\xff"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload binary")
    good = df.filter(is_object(parse_variant(F.col("payload").cast("string")))).select("i").collect()
    assert sorted(r.i for r in good) == [0, 1]


def test_chunk_past_a_million_has_its_own_folder(spark, tmp_path):
    rows = [(123456, 1, "a"), (1234567, 2, "b")]
    publish.write_chunks(spark.createDataFrame(rows, "chunk long, position long, line string"), str(tmp_path / "chunks"))
    assert sorted(p.name for p in (tmp_path / "chunks").glob("chunk=*")) == ["chunk=000000123456", "chunk=000001234567"]


def test_code_filter_reaches_the_scan(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/event_log.parquet")
    plan = events.tweet_events(log)._jdf.queryExecution().executedPlan().toString()
    assert "In(code, [" in plan
