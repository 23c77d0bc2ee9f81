"""Circles of friends: how many friends of a user are friends with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.store import cut_lineage


def friendships(e: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: links that are listed on both sides, in both directions, each once."""
    links = e.where(F.col("user_id") != F.col("friend_id"))
    pair = links.select(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b"),
                        (F.col("user_id") < F.col("friend_id")).alias("up"))
    mutual = pair.groupBy("a", "b").agg(F.bool_or("up").alias("up"), F.bool_or(~F.col("up")).alias("down")).where("up and down")
    one_way = lambda user, friend: F.struct(F.col(user).alias("user_id"), F.col(friend).alias("friend_id"))
    return mutual.select(F.inline(F.array(one_way("a", "b"), one_way("b", "a"))))


def circles(friends: DataFrame) -> DataFrame:
    """``(user_id, friends, triangles, closeness)`` from :func:`friendships`.

    Each friendship points from the user with fewer friends to the one with more. A triangle then has one user who points
    to both others, and is found where the lists of two friends meet. However popular, nobody points to more than
    ``sqrt(2 n)`` users of ``n`` friendships, so the lists stay short and no one's whole circle is ever paired up.
    """
    friends = cut_lineage(friends, "friendships")
    degrees = cut_lineage(friends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")), "friend_counts")
    sized = (friends.join(degrees, "user_id").withColumnRenamed("friends", "own")
             .join(degrees.select(F.col("user_id").alias("friend_id"), "friends"), "friend_id"))
    points = sized.where(F.struct("own", "user_id") < F.struct("friends", "friend_id"))
    ahead = cut_lineage(points.groupBy("user_id").agg(F.collect_list("friend_id").alias("ahead")), "friends_ahead")
    # The lists are written before they meet, so that Spark can split the many that point to a popular user.
    pointing = ahead.select(F.col("user_id").alias("first"), F.col("ahead").alias("known"), F.explode("ahead").alias("user_id"))
    meet = pointing.join(ahead, "user_id")
    shared = meet.select("first", F.col("user_id").alias("second"), F.array_intersect("known", "ahead").alias("third"))
    corners = shared.where(F.size("third") > 0).select(F.explode(F.concat(
        F.array(*[F.struct(F.col(c).alias("user_id"), F.size("third").cast("long").alias("n")) for c in ("first", "second")]),
        F.transform("third", lambda u: F.struct(u.alias("user_id"), F.lit(1).cast("long").alias("n"))))).alias("corner"))
    triangles = corners.groupBy("corner.user_id").agg(F.sum("corner.n").alias("triangles"))
    pairs = F.col("friends") * (F.col("friends") - 1) / 2
    return (degrees.join(triangles, "user_id", "left").na.fill(0, ["triangles"])
            .withColumn("closeness", F.when(F.col("friends") > 1, F.col("triangles") / pairs).otherwise(0.0)))
