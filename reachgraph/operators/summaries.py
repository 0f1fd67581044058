"""Questions answered from small mergeable summaries instead of views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachgraph.operators.graph import EventGraph
from reachgraph.operators.growth import day_number, day_start, tweet_days

# 2^13 entries: an overlap is off by 1.1 % of both days' viewers (standard error), 8 % is seven times that.
OVERLAP_LG_ENTRIES = 13
# Ranks of the median and the 90th percentile are off by 0.4 % of the viewers at most, with 99 % confidence.
DELAY_ENTRIES = 800


def daily_audiences(g: EventGraph) -> DataFrame:
    """msg_id, msg, day, audience: a theta sketch of the viewers of each message on each day with a tweet."""
    # One row for each viewer first, so that sketches see nobody twice and a popular message is spread.
    viewers = g.views_by_viewer("msg_id", day_number(F.col("first_ts")).alias("day")).distinct()
    sketches = viewers.groupBy("msg_id", "day").agg(F.theta_sketch_agg("viewer_id", OVERLAP_LG_ENTRIES).alias("audience"))
    return tweet_days(g).join(sketches, ["msg_id", "day"], "left")


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """msg, day, later_day, shared_estimate for every two days of a message.

    ``audiences`` is what ``daily_audiences`` gives, as stored; no view is read.
    """
    later = audiences.select("msg_id", F.col("day").alias("later"), F.col("audience").alias("other"))
    shared = F.theta_sketch_estimate(F.theta_intersection("audience", "other"))
    return (audiences.join(later, "msg_id").filter("day < later")
            .select("msg", day_start(F.col("day")).alias("day"), day_start(F.col("later")).alias("later_day"),
                    F.coalesce(shared, F.lit(0)).cast("long").alias("shared_estimate")))


def exposure_delay(g: EventGraph) -> DataFrame:
    """msg, viewers, median_delay, p90_delay: microseconds from a message's first tweet to each viewer's first view."""
    start = g.tweets.groupBy("msg_id").agg(F.min("ts").alias("start"))
    first = g.views_by_viewer("msg_id", "ts").groupBy("msg_id", "viewer_id").agg(F.min("ts").alias("seen"))
    # Sketches hold times, so they merge without the start, which is taken off at the end.
    per_message = first.groupBy("msg_id").agg(F.count(F.lit(1)).alias("viewers"), F.kll_sketch_agg_bigint("seen", DELAY_ENTRIES).alias("times"))
    delay = lambda rank: F.kll_sketch_get_quantile_bigint("times", F.lit(rank)) - F.col("start")
    return (g.by_message(per_message.join(start, "msg_id")).join(g.messages, "msg_id")
            .select("msg", "viewers", delay(0.5).alias("median_delay"), delay(0.9).alias("p90_delay")))
