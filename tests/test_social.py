"""Social-network jobs against reference SQL, plus hand-made thread and feed cases."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tablewright.operators import social
from tablewright.plans import social as plans
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (plans.friend_pairs, plans.FRIEND_PAIRS_SQL),
    (plans.latest_post_versions, plans.LATEST_POST_VERSIONS_SQL),
    (plans.friends_feed, plans.FRIENDS_FEED_SQL),
    (plans.ranked_feed, plans.RANKED_FEED_SQL),
    (plans.reply_threads, plans.REPLY_THREADS_SQL),
    (plans.thread_sizes, plans.THREAD_SIZES_SQL),
    (plans.check_constraints, plans.CHECK_CONSTRAINTS_SQL),
    (plans.load_consistent_posts, plans.LOAD_CONSISTENT_POSTS_SQL),
    (plans.count_values, plans.COUNT_VALUES_SQL),
    (plans.missing_rows, plans.MISSING_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_threads_with_cycle_missing_parent_and_depth_cap(spark):
    # Made-up reply chains: a root, a chain of 5, a two-post cycle, a dangling reply, a self-loop.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (10, 11), (11, 10), (20, 999), (21, 20), (30, 30)]
    posts = spark.createDataFrame(rows, "post_id long, parent_id long")
    got = {r["post_id"]: (r["root_id"], r["depth"]) for r in social.reply_threads(posts).collect()}
    assert got[1] == (1, 0) and got[6] == (1, 5) and got[3] == (1, 2)
    for pid in (10, 11, 20, 21, 30):
        assert got[pid] == (None, None)
    capped = {r["post_id"]: r["depth"] for r in social.reply_threads(posts, max_depth=3).collect()}
    assert capped[4] == 3 and capped[5] is None


def test_posts_left_out_along_long_threads(spark):
    # Made-up posts: 0 replies to a missing post and heads a chain of 40; 100 and 101 reply to each other and have a
    # reply; 200 has an unknown author and replies to a missing post; 201 replies to 200.
    rows = [(0, 1, 999)] + [(i, 1, i - 1) for i in range(1, 40)] + [(100, 1, 101), (101, 2, 100), (102, 2, 101)]
    posts = spark.createDataFrame(rows + [(200, 7, 999), (201, 1, 200), (300, 2, None)],
                                  "post_id long, user_id long, parent_id long")
    members = spark.createDataFrame([(1,), (2,)], "user_id long")
    found = {r.post_id: r.reason for r in social.inconsistent_posts(posts, members).collect()}
    assert found == {0: "parent", **{i: "thread" for i in range(1, 40)}, 200: "author", 201: "thread"}
    assert social.inconsistent_posts(posts.where("post_id >= 300"), members).count() == 0


def test_loaded_and_left_out_posts_hold_every_post_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    plans.load_consistent_posts(spark, data_dir, str(tmp_path))
    loaded, aside = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("posts", "set_aside"))
    posts = spark.read.parquet(f"{data_dir}/posts.parquet")
    assert loaded.columns == posts.columns
    ids = sorted(r.post_id for r in loaded.select("post_id").unionAll(aside.select("post_id")).collect())
    assert ids == sorted(r.post_id for r in posts.select("post_id").distinct().collect())


def test_friend_pairs_are_symmetric(spark):
    # Made-up edges: one stored both ways with different statuses, a pending one, a self edge.
    edges = spark.createDataFrame(
        [(1, 2, "connected"), (2, 1, "pending"), (3, 4, "pending"), (5, 5, "connected"), (1, 2, "connected")],
        "user_id1 long, user_id2 long, status string")
    pairs = {(r[0], r[1]) for r in social.friend_pairs(edges).collect()}
    assert pairs == {(1, 2), (2, 1)}


def exact_ratings(members, replies, damping=0.85):
    """Solve the rating equations as one linear system."""
    at = {m: i for i, m in enumerate(members)}
    n = len(members)
    flow = np.zeros((n, n))
    for (a, b), count in replies.items():
        flow[at[b], at[a]] = count
    given = flow.sum(axis=0)
    flow = np.where(given > 0, flow / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(members, np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_member_ratings_solve_their_equations(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    members = [r.user_id for r in spark.read.parquet(f"{data_dir}/members.parquet").select("user_id").distinct().collect()]
    posts = {}
    for p in spark.read.parquet(f"{data_dir}/posts.parquet").orderBy("ingested_at").collect():
        posts[p.post_id] = p
    known = set(members)
    replies = Counter()
    for p in posts.values():
        parent = posts.get(p.parent_id)
        if parent and p.user_id != parent.user_id and {p.user_id, parent.user_id} <= known:
            replies[p.user_id, parent.user_id] += 1
    exact = exact_ratings(members, replies)
    received = Counter()
    for (_, author), count in replies.items():
        received[author] += count
    rows = plans.member_ratings(spark, data_dir).collect()
    assert {r.user_id: r.replies_received for r in rows} == {m: received[m] for m in members}
    assert sum(r.rating for r in rows) == pytest.approx(1)
    assert all(abs(r.rating - exact[r.user_id]) <= 0.01 * exact[r.user_id] for r in rows)


def test_ratings_on_a_slow_ring_and_without_replies(spark):
    members = spark.range(12).withColumnRenamed("id", "user_id")
    ring = {(i, (i + 1) % 12 if i < 11 else 5): 1 + i for i in range(12)}
    replies = spark.createDataFrame([(a, b, n) for (a, b), n in ring.items()], "user_id long, author_id long, n_replies long")
    exact = exact_ratings(list(range(12)), ring)
    rows = social.member_ratings(replies, members).collect()
    assert all(abs(r.rating - exact[r.user_id]) <= 0.01 * exact[r.user_id] for r in rows)
    assert [r.rating for r in social.member_ratings(replies.limit(0), members).collect()] == [pytest.approx(1 / 12)] * 12
    assert social.member_ratings(replies, members.limit(0)).count() == 0
