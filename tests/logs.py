"""Small hand-built event logs with known answers.

All names, texts and ids here are made up for the tests.
"""

from reachgraph.schema import EVENT_SCHEMA


def ev(seq, code, id=None, ts=None, name=None, follower_id=None, followed_id=None,
       msg=None, user_id=None, original_user_id=None):
    return (seq, code, id, ts, name, follower_id, followed_id, msg, user_id, original_user_id)


# Two texts, one of them told by two people.
SMALL_LOG = [
    ev(1, "user", 7, 1, "Ada"), ev(2, "user", 8, 2, "Ben"), ev(3, "user", 9, 3, "Cy"),
    ev(4, "user", 12, 4, "Dee"),
    ev(5, "follow", 501, 5, follower_id=8, followed_id=7),
    ev(6, "follow", 502, 6, follower_id=9, followed_id=7),
    ev(7, "follow", 503, 7, follower_id=12, followed_id=9),
    ev(8, "tweet", 70, 20, msg="rain again", user_id=7),
    ev(9, "tweet", 71, 35, msg="rain again", user_id=9),
    ev(10, "tweet", 72, 40, msg="late bus", user_id=7),
]

# Edge cases of point-in-time behaviour; ts equals seq.
EDGE_LOG = [
    ev(1, "user", 1, 1, "a"), ev(2, "user", 1, 2, "b"),
    ev(3, "follow", 900, 3, follower_id=2, followed_id=1),
    ev(4, "user", 2, 4, "c"),
    ev(5, "tweet", 10, 5, msg="x", user_id=1),
    ev(6, "follow", 901, 6, follower_id=2, followed_id=1),
    ev(7, "follow", 902, 7, follower_id=2, followed_id=1),
    ev(8, "tweet", 11, 8, msg="x", user_id=1),
    ev(9, "unfollow", 903, 9, follower_id=2, followed_id=1),
    ev(10, "tweet", 12, 10, msg="x", user_id=1),
    ev(11, "follow", 904, 11, follower_id=2, followed_id=2),
    ev(12, "tweet", 13, 12, msg="y", user_id=2),
    ev(13, "tweet", 14, 13, msg="z", user_id=9),
    ev(14, "user", 3, 14, "d"), ev(15, "del_user", 3, 15),
    ev(16, "user", 3, 16, "e"),
    ev(17, "follow", 905, 17, follower_id=3, followed_id=1),
    ev(18, "tweet", 15, 18, msg="x", user_id=1),
    ev(19, "del_user", 3, 19), ev(20, "user", 3, 20, "f"),
    ev(21, "tweet", 16, 21, msg="y", user_id=1),
]


def log_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
