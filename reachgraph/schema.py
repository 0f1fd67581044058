"""Fixed schemas of the event log and the tables derived from it."""

from pyspark.sql import types as T

# Fields of one event, in the order the log stores them.
EVENT_FIELDS = [
    ("seq", T.LongType()),
    ("code", T.StringType()),
    ("id", T.LongType()),
    ("ts", T.LongType()),
    ("name", T.StringType()),
    ("follower_id", T.LongType()),
    ("followed_id", T.LongType()),
    ("msg", T.StringType()),
    ("user_id", T.LongType()),
    ("original_user_id", T.LongType()),
]

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Integer-valued event fields; the rest are text.
INTEGER_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.LongType)]
TEXT_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.StringType)]

# The event kinds the graph understands. A retweet is applied as a tweet.
USER = "user"
DEL_USER = "del_user"
FOLLOW = "follow"
UNFOLLOW = "unfollow"
TWEET = "tweet"
RETWEET = "retweet"
KNOWN_CODES = [USER, DEL_USER, FOLLOW, UNFOLLOW, TWEET]

VIEW_SCHEMA = T.StructType([
    T.StructField("viewer_id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("via", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("append_ts", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
