"""Friend graphs, feeds and reply threads.

Popular members hold a large share of edges and posts. Two rules keep them
from overloading one task:

* Per-group top-k is written as ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each partition sends at most k
  rows per group. When the score does not depend on the viewer, posts are cut
  to k per author before they are fanned out to viewers.
* Fan-out joins on a popular author salt that author's edges over several
  tasks and repeat its (few) posts per salt; other authors join normally.

Reply threads are resolved by pointer jumping: each pass doubles the distance
every post has climbed, so a depth cap of 100 needs 7 passes instead of 100
self-joins. Every pass is checkpointed to cut the plan's lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import last_per_key, top_per_group
from tablewright.session import checkpoint_root


def friend_pairs(edges: DataFrame, a: str = "user_id1", b: str = "user_id2", status: str = "status",
                 connected: str = "connected") -> DataFrame:
    """Symmetric, distinct (user_id, friend_id) pairs of connected edges, self-pairs dropped."""
    live = edges.where(F.col(status) == connected).where(F.col(a) != F.col(b))
    both = live.select(F.explode(F.array(
        F.struct(F.col(a).alias("user_id"), F.col(b).alias("friend_id")),
        F.struct(F.col(b).alias("user_id"), F.col(a).alias("friend_id")))).alias("p")).select("p.*")
    return both.distinct()


def latest_versions(posts: DataFrame, key: str = "post_id", version: str = "ingested_at") -> DataFrame:
    """One row per post: the last delivered version."""
    return last_per_key(posts, key, version)


def friends_feed(posts: DataFrame, members: DataFrame, pairs: DataFrame, viewers: DataFrame,
                 window_hours: int = 24) -> DataFrame:
    """Friends' posts of the last ``window_hours`` hours for each viewer, with the author's nickname.

    The window ends at the newest post (a scalar subquery). Nicknames are joined
    at post granularity, before the fan-out to viewers.
    """
    newest = posts.select(F.max("created_at")).scalar()
    recent = posts.where(F.col("created_at") >= newest - F.expr(f"INTERVAL {window_hours} HOURS")) \
        .select("post_id", F.col("user_id").alias("author_id"), "created_at", "text", "attachment")
    named = recent.join(members.select(F.col("user_id").alias("author_id"), "nickname"), "author_id", "left")
    viewer_friends = pairs.join(viewers.select("user_id").distinct(), "user_id") \
        .select(F.col("user_id").alias("viewer_id"), F.col("friend_id").alias("author_id"))
    return viewer_friends.join(named, "author_id").select(
        "viewer_id", "post_id", "author_id", "nickname", "created_at", "text", "attachment")


def ranked_feed(posts: DataFrame, pairs: DataFrame, k: int = 20) -> DataFrame:
    """Each viewer's best k friends' posts by likes, then recency, then post id (all descending)."""
    order = [F.col("likes").desc(), F.col("created_at").desc(), F.col("post_id").desc()]
    per_author = top_per_group(posts.select("post_id", F.col("user_id").alias("author_id"), "likes", "created_at"),
                               "author_id", order, k, "__author_rank").drop("__author_rank")
    candidates = pairs.select(F.col("user_id").alias("viewer_id"), F.col("friend_id").alias("author_id")) \
        .join(per_author, "author_id")
    return top_per_group(candidates, "viewer_id", order, k).select(
        "viewer_id", "rank", "post_id", "author_id", "likes", "created_at")


def reply_threads(posts: DataFrame, max_depth: int = 100, key: str = "post_id",
                  parent: str = "parent_id") -> DataFrame:
    """Root and depth of every post; NULL for a missing parent, a cycle, or depth over ``max_depth``.

    State per post: ``anc`` (the post reached after ``steps`` parent links),
    ``done`` once ``anc`` is a root or the chain broke, and ``broken``. Each
    pass joins only unfinished posts with their ancestor's state, doubling the
    distance climbed; finished posts (which all point at a few roots) skip the
    join. The loop ends early once every post is finished.
    """
    checkpoint_root(posts.sparkSession)
    nodes = posts.select(F.col(key).alias("id"), F.col(parent).alias("parent"))
    is_root = F.col("parent").isNull()
    start = nodes.select(
        "id", F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("steps"), is_root.alias("done"))
    # A parent that is not a post breaks the chain of every post beneath it.
    known = nodes.select(F.col("id").alias("anc"), F.lit(True).alias("__known"))
    state = start.join(known, "anc", "left").select(
        "id", "anc", "steps",
        (F.col("done") | F.col("__known").isNull()).alias("done"),
        (~F.col("done") & F.col("__known").isNull()).alias("broken")).checkpoint()
    for _ in range(math.ceil(math.log2(max_depth + 1)) + 1):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        ahead = state.select(F.col("id").alias("anc"), F.col("anc").alias("a2"), F.col("steps").alias("s2"),
                             F.col("done").alias("d2"), F.col("broken").alias("b2"))
        moved = state.where(~F.col("done")).join(ahead, "anc").select(
            "id", F.col("a2").alias("anc"), (F.col("steps") + F.col("s2")).alias("steps"),
            # Chains past the cap stop climbing: their answer is NULL either way.
            (F.col("d2") | (F.col("steps") + F.col("s2") > max_depth)).alias("done"),
            F.col("b2").alias("broken"))
        state = state.where(F.col("done")).unionByName(moved).checkpoint()
    ok = F.col("done") & ~F.col("broken") & (F.col("steps") <= max_depth)
    return state.select(
        F.col("id").alias(key),
        F.when(ok, F.col("anc")).alias("root_id"),
        F.when(ok, F.col("steps")).cast("int").alias("depth"))


def reply_weights(posts: DataFrame, members: DataFrame) -> DataFrame:
    """How often each member replies to each other member: user_id, author_id and n_replies.

    ``posts`` has one row per post. Replies to missing posts or to oneself and
    posts of unknown authors do not count.
    """
    known = members.select("user_id").distinct()
    own = posts.join(known, "user_id", "left_semi").select("post_id", "user_id", "parent_id")
    parents = own.select(F.col("post_id").alias("parent_id"), F.col("user_id").alias("author_id"))
    return own.where("parent_id IS NOT NULL").join(parents, "parent_id").where("user_id <> author_id") \
        .groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("n_replies"))


def member_ratings(replies: DataFrame, members: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Rate members by the replies they get, where replies of highly rated members count more.

    Each member hands on ``damping`` of their rating to the authors they reply
    to, in proportion to the replies; members who never reply hand it on to
    everyone. The rest is spread evenly. Ratings sum to 1.

    Rounds go on until no rating moves by more than ``tolerance`` of what every
    member gets in any case. Each rating is then within ``tolerance`` of its
    exact value: later moves shrink at least as fast as the shares handed on.
    """
    checkpoint_root(replies.sparkSession)
    given = replies.groupBy("user_id").agg(F.sum("n_replies").alias("n_given"))
    shares = replies.join(given, "user_id").select(
        "user_id", "author_id", (F.col("n_replies") / F.col("n_given")).alias("share")).checkpoint()
    received = replies.groupBy(F.col("author_id").alias("user_id")).agg(F.sum("n_replies").alias("replies_received"))
    people = members.select("user_id").distinct().join(received, "user_id", "left") \
        .join(given.select("user_id", F.lit(False).alias("silent")), "user_id", "left") \
        .select("user_id", F.coalesce("replies_received", F.lit(0)).alias("replies_received"),
                F.coalesce("silent", F.lit(True)).alias("silent")).checkpoint()
    n, n_silent = people.agg(F.count(F.lit(1)), F.count_if("silent")).first()
    if n == 0:
        return people.select("user_id", "replies_received", F.lit(0.0).alias("rating"))
    base, kept_by_silent, moved = (1 - damping) / n, n_silent / n, 1.0
    ratings = people.withColumn("rating", F.lit(1.0 / n))
    while moved > tolerance * base:
        handed_on = shares.join(ratings.select("user_id", "rating"), "user_id").groupBy(
            F.col("author_id").alias("user_id")).agg(F.sum(F.col("rating") * F.col("share")).alias("gained"))
        rating = base + damping * (F.coalesce("gained", F.lit(0.0)) + kept_by_silent / n)
        ratings = ratings.join(handed_on, "user_id", "left").select(
            "user_id", "replies_received", "silent", rating.alias("rating"),
            F.abs(rating - F.col("rating")).alias("moved")).checkpoint()
        moved, kept_by_silent = ratings.agg(
            F.max("moved"), F.coalesce(F.sum(F.when(F.col("silent"), F.col("rating"))), F.lit(0.0))).first()
    return ratings.select("user_id", "replies_received", "rating")


def inconsistent_posts(posts: DataFrame, members: DataFrame) -> DataFrame:
    """Posts to leave out so that every remaining author and replied-to post exists: post_id and reason.

    The reason is 'author' if the author is no member, else 'parent' if the
    replied-to post does not exist, else 'thread': that post is left out itself.
    ``posts`` has one row per post. Replies in a cycle stay if their authors exist.

    Each round looks twice as far up the threads. Once a round finds no new
    post, there is none: one further up would have a reply at just that distance.
    """
    checkpoint_root(posts.sparkSession)
    known = members.select("user_id", F.lit(True).alias("is_member")).distinct()
    there = posts.select(F.col("post_id").alias("parent_id"), F.lit(True).alias("is_post"))
    reason = F.when(F.col("is_member").isNull(), "author") \
        .when(F.col("parent_id").isNotNull() & F.col("is_post").isNull(), "parent")
    state = posts.select("post_id", "user_id", "parent_id").join(known, "user_id", "left") \
        .join(there, "parent_id", "left").select("post_id", F.col("parent_id").alias("above"), reason.alias("reason")).checkpoint()
    found, before = state.where("reason IS NOT NULL").count(), 0
    while found > before:
        ahead = state.select(F.col("post_id").alias("above"), F.col("above").alias("next"), F.col("reason").alias("fault"))
        climbing = F.col("reason").isNull() & F.col("above").isNotNull()
        state = state.where(~climbing).unionByName(state.where(climbing).join(ahead, "above").select(
            "post_id", F.col("next").alias("above"), F.when(F.col("fault").isNotNull(), "thread").alias("reason"))).checkpoint()
        found, before = state.where("reason IS NOT NULL").count(), found
    return state.where("reason IS NOT NULL").select("post_id", "reason")
