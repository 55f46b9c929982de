"""Small social network: friend pairs, feeds, reply threads and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import normalize, profile, social
from tablewright.session import work_dir
from tablewright.sources.io import read_table


def _latest_posts(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Each post's last delivered version, carrying only ``cols`` (and the version) through the shuffle."""
    posts = read_table(spark, data_dir, "posts")
    if cols is not None:
        posts = posts.select(*dict.fromkeys(["post_id", *cols, "ingested_at"]))
    return social.latest_versions(posts)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.friend_pairs(read_table(spark, data_dir, "friendships"))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One symmetric row per ordered pair of connected friends."""
    return _pairs(spark, data_dir)


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's last delivered version."""
    return _latest_posts(spark, data_dir)


def friends_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each online member, friends' posts of the last day with the author's nickname."""
    members = read_table(spark, data_dir, "members")
    viewers = members.where(F.col("status") == "online")
    return social.friends_feed(_latest_recent_posts(spark, data_dir), members, _pairs(spark, data_dir), viewers)


def _latest_recent_posts(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Latest versions of the posts created in the last ``window_hours`` hours.

    The latest version of every post is found on narrow key columns; post
    texts are read only for rows already inside the window, so long texts of
    old posts never enter a shuffle.
    """
    posts = read_table(spark, data_dir, "posts")
    newest = posts.select(F.max("created_at")).scalar()
    in_window = posts.where(F.col("created_at") >= newest - F.expr(f"INTERVAL {window_hours} HOURS"))
    latest = posts.groupBy("post_id").agg(F.max("ingested_at").alias("ingested_at"))
    return in_window.join(latest, ["post_id", "ingested_at"], "left_semi").dropDuplicates(["post_id"])


def ranked_feed(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each member's best k friends' posts by likes, then recency."""
    posts = _latest_posts(spark, data_dir, ["user_id", "likes", "created_at"])
    return social.ranked_feed(posts, _pairs(spark, data_dir), k)


def reply_threads(spark: SparkSession, data_dir: str, max_depth: int = 100) -> DataFrame:
    """Root post and depth of every post (NULL for broken, cyclic or too deep chains)."""
    return social.reply_threads(_latest_posts(spark, data_dir, ["parent_id"]), max_depth)


def thread_sizes(spark: SparkSession, data_dir: str, max_depth: int = 100) -> DataFrame:
    """Per thread root: posts in the thread (root included) and the deepest reply level.

    Posts whose chain is broken, cyclic or too deep belong to no thread. The
    count per root aggregates partially on the map side, so one huge thread
    costs one row per partition in the shuffle.
    """
    threads = reply_threads(spark, data_dir, max_depth).where(F.col("root_id").isNotNull())
    return threads.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_posts"), F.max("depth").alias("max_depth"))


def member_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's rating by replies received, so that a feed can put posts of highly rated friends first."""
    members = read_table(spark, data_dir, "members")
    posts = _latest_posts(spark, data_dir, ["user_id", "parent_id"])
    return social.member_ratings(social.reply_weights(posts, members), members)


def load_consistent_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the posts whose author and replied-to posts all exist; return the others with the reason.

    Writes ``<out_dir>/posts``, with all columns of each post's last version,
    and ``<out_dir>/set_aside``.
    """
    out = out_dir or work_dir(spark, "consistent_posts")
    posts = _latest_posts(spark, data_dir)
    keys = _latest_posts(spark, data_dir, ["user_id", "parent_id"]).drop("ingested_at")
    faults = social.inconsistent_posts(keys, read_table(spark, data_dir, "members"))
    keys.join(faults, "post_id").select("post_id", "user_id", "parent_id", "reason") \
        .write.mode("overwrite").parquet(f"{out}/set_aside")
    set_aside = spark.read.parquet(f"{out}/set_aside")
    posts.join(set_aside, "post_id", "left_anti").write.mode("overwrite").parquet(f"{out}/posts")
    return set_aside


# (table, key column) primary keys and (table, referring column, target table, target column) references.
PRIMARY_KEYS = [("members", "user_id"), ("addresses", "address_id"), ("posts", "post_id")]
REFERENCES = [("members", "address_id", "addresses", "address_id"),
              ("friendships", "user_id1", "members", "user_id"),
              ("friendships", "user_id2", "members", "user_id"),
              ("posts", "user_id", "members", "user_id"),
              ("posts", "parent_id", "posts", "post_id")]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate primary keys and orphaned references; one row per broken (constraint, value)."""
    tables = {t: read_table(spark, data_dir, t) for t in ("members", "addresses", "friendships", "posts")}
    return normalize.check_constraints(tables, PRIMARY_KEYS, REFERENCES)


def count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of posts and the non-NULL count of each column."""
    return profile.count_values(read_table(spark, data_dir, "posts"))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members rows with at least one missing cell."""
    return profile.missing_rows(read_table(spark, data_dir, "members"))


# Reference SQL (DuckDB) for the social jobs.
_PAIRS_SQL = """
SELECT DISTINCT user_id, friend_id FROM (
  SELECT user_id1 AS user_id, user_id2 AS friend_id FROM friendships WHERE status = 'connected'
  UNION ALL SELECT user_id2, user_id1 FROM friendships WHERE status = 'connected')
WHERE user_id <> friend_id
"""
_LATEST_SQL = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1"
FRIEND_PAIRS_SQL = _PAIRS_SQL
LATEST_POST_VERSIONS_SQL = _LATEST_SQL
FRIENDS_FEED_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}), latest AS ({_LATEST_SQL}),
recent AS (SELECT * FROM latest WHERE created_at >= (SELECT max(created_at) FROM posts) - INTERVAL 24 HOUR)
SELECT p.user_id AS viewer_id, r.post_id, r.user_id AS author_id, m.nickname, r.created_at, r.text, r.attachment
FROM pairs p JOIN members v ON v.user_id = p.user_id AND v.status = 'online'
JOIN recent r ON r.user_id = p.friend_id
LEFT JOIN members m ON m.user_id = r.user_id
"""
RANKED_FEED_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}), latest AS ({_LATEST_SQL})
SELECT viewer_id, CAST(rank AS INTEGER) AS rank, post_id, author_id, likes, created_at FROM (
  SELECT p.user_id AS viewer_id, l.post_id, l.user_id AS author_id, l.likes, l.created_at,
         row_number() OVER (PARTITION BY p.user_id ORDER BY l.likes DESC, l.created_at DESC, l.post_id DESC) AS rank
  FROM pairs p JOIN latest l ON l.user_id = p.friend_id) WHERE rank <= 20
"""
REPLY_THREADS_SQL = f"""
WITH RECURSIVE latest AS ({_LATEST_SQL}),
walk(post_id, cur, steps) AS (
  SELECT post_id, post_id, 0 FROM latest
  UNION ALL
  SELECT w.post_id, l.parent_id, w.steps + 1 FROM walk w JOIN latest l ON l.post_id = w.cur
  WHERE l.parent_id IS NOT NULL AND w.steps < 101),
ends AS (SELECT w.post_id, w.cur, w.steps FROM walk w JOIN latest l ON l.post_id = w.cur
         WHERE l.parent_id IS NULL AND w.steps <= 100)
SELECT l.post_id, e.cur AS root_id, CAST(e.steps AS INTEGER) AS depth
FROM latest l LEFT JOIN ends e ON e.post_id = l.post_id
"""
THREAD_SIZES_SQL = f"""
SELECT root_id, count(*) AS n_posts, max(depth) AS max_depth
FROM ({REPLY_THREADS_SQL}) WHERE root_id IS NOT NULL GROUP BY root_id
"""
CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}.{c}' AS constraint, 'duplicate_key' AS kind, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
     f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in PRIMARY_KEYS]
    + [f"SELECT '{t}.{c}', 'orphan', CAST({c} AS VARCHAR), count(*) FROM {t} "
       f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL) GROUP BY {c}"
       for t, c, tt, tc in REFERENCES])
LOAD_CONSISTENT_POSTS_SQL = f"""
WITH RECURSIVE latest AS ({_LATEST_SQL}),
judged AS (
  SELECT post_id, user_id, parent_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = l.user_id) THEN 'author'
              WHEN parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM latest p WHERE p.post_id = l.parent_id)
              THEN 'parent' END AS reason
  FROM latest l),
aside(post_id) AS (SELECT post_id FROM judged WHERE reason IS NOT NULL
                   UNION SELECT j.post_id FROM aside a JOIN judged j ON j.parent_id = a.post_id)
SELECT post_id, user_id, parent_id, coalesce(reason, 'thread') AS reason FROM judged JOIN aside USING (post_id)
"""
COUNT_VALUES_SQL = "SELECT '*' AS column, count(*) AS n_values FROM posts\n" + "".join(
    f"UNION ALL SELECT '{c}', count({c}) FROM posts\n" for c in
    ["post_id", "user_id", "parent_id", "created_at", "text", "attachment", "likes", "views", "ingested_at"])
MISSING_ROWS_SQL = "SELECT * FROM members WHERE " + " OR ".join(
    f"{c} IS NULL" for c in ["user_id", "name", "nickname", "email", "birth_date", "address_id", "login", "status"])
