"""Streaming jobs: running word counts, daily post activity, live feeds, incremental loads.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes each micro-batch to an exactly-once
batch folder (see :mod:`tablewright.streaming.sinks`). Running a job again with
the same folders resumes where it stopped: committed batches are skipped and
an interrupted batch is replayed over its own output.

``available_now`` runs process what has arrived and stop, which is how a
scheduled incremental job runs; pass ``available_now=False`` to keep a query
running and get its handle back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tablewright.functions.text import whitespace_tokens
from tablewright.operators import models, social
from tablewright.operators.relational import top_per_group
from tablewright.operators.sessions import user_sessions
from tablewright.streaming.sinks import BATCH_COL, latest_per_key, read_batches, write_batch


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool, name: str):
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"{name} failed: {query.exception()}")
    return query


# ---------------------------------------------------------------- word counts

WORD_COUNT_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "word", "type": "string", "nullable": True, "metadata": {}},
    {"name": "count", "type": "long", "nullable": True, "metadata": {}}]})


def word_count_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Running lower-cased white-space word counts over arriving lines.

    The counts live in the streaming state store (one entry per word); each
    batch's changed counts are written in update mode to its batch folder.
    """
    lines = _source(spark, source_dir, schema, files_per_batch)
    counts = lines.select(F.explode(whitespace_tokens(F.lower("value"))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out_dir}/updates", batch_id))
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "word_count_stream")


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running count of every word."""
    return latest_per_key(read_batches(spark, f"{out_dir}/updates", WORD_COUNT_SCHEMA), ["word"])


# ---------------------------------------------------------------- daily post activity

DAILY_POSTS_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "day", "type": "date", "nullable": True, "metadata": {}},
    {"name": "n_posts", "type": "long", "nullable": True, "metadata": {}},
    {"name": "n_replies", "type": "long", "nullable": True, "metadata": {}}]})
DAILY_AUTHORS_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "day", "type": "date", "nullable": True, "metadata": {}},
    {"name": "n_authors", "type": "long", "nullable": True, "metadata": {}}]})


def daily_post_activity_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                               files_per_batch: int | None = None, available_now: bool = True):
    """Per creation day: distinct posts, replies and authors, updated as (late) posts arrive.

    Two stateful queries over the same source: one drops redelivered post ids
    and counts posts and replies per day; the other drops repeated (day,
    author) pairs and counts authors per day. A late post updates its own
    creation day, whose running totals are kept in state.
    """
    posts = _source(spark, source_dir, schema, files_per_batch) \
        .withColumn("day", F.to_date("created_at"))
    per_day = posts.dropDuplicates(["post_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count("parent_id").alias("n_replies"))
    q1 = per_day.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out_dir}/posts", batch_id))
    authors = posts.select("day", "user_id").dropDuplicates(["day", "user_id"]) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_authors"))
    q2 = authors.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out_dir}/authors", batch_id))
    return (_start(q1, f"{out_dir}/_checkpoint_posts", available_now, "daily_posts"),
            _start(q2, f"{out_dir}/_checkpoint_authors", available_now, "daily_authors"))


def current_daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    posts = latest_per_key(read_batches(spark, f"{out_dir}/posts", DAILY_POSTS_SCHEMA), ["day"])
    authors = latest_per_key(read_batches(spark, f"{out_dir}/authors", DAILY_AUTHORS_SCHEMA), ["day"])
    return posts.join(authors, "day", "left").select(
        "day", "n_posts", "n_replies", F.coalesce("n_authors", F.lit(0)).alias("n_authors"))


# ---------------------------------------------------------------- ranked feed

AUTHOR_BUCKETS = 32
SLICES = 16    # tasks that may write one bucket of a batch


def ranked_feed_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, k: int = 20,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Keep each author's best k posts current as posts (and redelivered versions) arrive.

    Per batch: the batch's latest version of each post is stored, partitioned
    by a hash bucket of the author. For each author the batch touched, its new
    top k is the top k of its current top k merged with the batch's versions,
    which is exact unless the batch lowers the score of a post in that top k;
    only such authors are recomputed from all their stored versions (reading
    just their buckets). Viewers' feeds are the per-author lists fanned out
    over the friend pairs and cut to k.
    """
    order = [F.col("likes").desc(), F.col("created_at").desc(), F.col("post_id").desc()]
    cols = ["post_id", "user_id", "likes", "created_at", "ingested_at"]
    version_schema = StructType([f for f in schema.fields if f.name in cols]
                                + [StructField("author_bucket", IntegerType())])
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(AUTHOR_BUCKETS)).cast("int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = social.latest_versions(batch.select(*cols)).withColumn("author_bucket", bucket).persist()
        fresh.repartition("author_bucket", F.pmod(F.xxhash64("post_id"), F.lit(SLICES))).write.mode("overwrite").partitionBy("author_bucket") \
            .parquet(f"{out_dir}/versions/{BATCH_COL}={batch_id}")
        touched = fresh.select("user_id").distinct()
        current = _current_author_tops(spark, out_dir, before=batch_id) \
            .join(touched.select(F.col("user_id").alias("author_id")), "author_id", "left_semi")
        # An author needs a full recompute only when this batch lowers the score of a post in its
        # current top k: a post outside the stored top k may then have to move in.
        demoted = fresh.alias("f").join(current.alias("c"), F.col("f.post_id") == F.col("c.post_id")) \
            .where((F.col("f.ingested_at") > F.col("c.ingested_at"))
                   & (F.struct(F.col("f.likes"), F.col("f.created_at"))
                      < F.struct(F.col("c.likes"), F.col("c.created_at")))) \
            .select(F.col("f.user_id").alias("user_id")).distinct()
        # Rows no newer than what earlier batches stored may be stale versions: recompute their authors too.
        prior_max = read_batches(spark, f"{out_dir}/progress", PROGRESS_SCHEMA, before=batch_id) \
            .agg(F.max("max_ingested_at")).first()[0]
        if prior_max is not None:
            late = fresh.where(F.col("ingested_at") <= F.lit(prior_max)).select("user_id").distinct()
            demoted = demoted.unionByName(late).distinct()
        demoted = demoted.persist()
        merged = social.latest_versions(
            fresh.join(demoted, "user_id", "left_anti").select(*cols).unionByName(
                current.select("post_id", F.col("author_id").alias("user_id"), "likes", "created_at", "ingested_at")
                .join(demoted, "user_id", "left_anti")))
        # The buckets that hold affected authors, at most AUTHOR_BUCKETS numbers, prune the stored versions.
        buckets = [r[0] for r in demoted.select(bucket.alias("b")).distinct().collect()]
        stored = read_batches(spark, f"{out_dir}/versions", version_schema) \
            .where(F.col("author_bucket").isin(buckets)).join(demoted, "user_id", "left_semi").select(*cols)
        latest = merged.unionByName(social.latest_versions(stored)) if buckets else merged
        best = top_per_group(latest.select("post_id", F.col("user_id").alias("author_id"), "likes",
                                           "created_at", "ingested_at"), "author_id", order, k, "author_rank")
        write_batch(best, f"{out_dir}/author_top", batch_id)
        newest = fresh.agg(F.max("ingested_at").alias("max_ingested_at"))
        write_batch(newest, f"{out_dir}/progress", batch_id)
        demoted.unpersist()
        fresh.unpersist()

    posts = _source(spark, source_dir, schema, files_per_batch)
    writer = posts.writeStream.foreachBatch(apply)
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "ranked_feed_stream")


PROGRESS_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "max_ingested_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})
AUTHOR_TOP_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "post_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "author_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "likes", "type": "long", "nullable": True, "metadata": {}},
    {"name": "created_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "ingested_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "author_rank", "type": "integer", "nullable": True, "metadata": {}}]})


def _current_author_tops(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Each author's top-k rows from the latest batch that rewrote them (optionally before a batch)."""
    tops = read_batches(spark, f"{out_dir}/author_top", AUTHOR_TOP_SCHEMA, before=before)
    latest_batch = tops.groupBy("author_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return tops.join(latest_batch, ["author_id", BATCH_COL]).drop(BATCH_COL, "author_rank")


def current_ranked_feed(spark: SparkSession, out_dir: str, friendships: DataFrame, k: int = 20) -> DataFrame:
    """Each viewer's best k friends' posts from the current per-author lists."""
    current = _current_author_tops(spark, out_dir).drop("ingested_at")
    pairs = social.friend_pairs(friendships)
    order = [F.col("likes").desc(), F.col("created_at").desc(), F.col("post_id").desc()]
    candidates = pairs.select(F.col("user_id").alias("viewer_id"), F.col("friend_id").alias("author_id")) \
        .join(current, "author_id")
    return top_per_group(candidates, "viewer_id", order, k).select(
        "viewer_id", "rank", "post_id", "author_id", "likes", "created_at")


# ---------------------------------------------------------------- incremental sales load

def sales_incremental_load(spark: SparkSession, source_dir: str, schema: StructType, tables_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Split arriving wide sales exports into sale, buyer and place tables, exactly once.

    Sales are appended. Buyer and place rows are merged: a batch stores only
    the distinct rows that no earlier batch stored, so replaying a batch after
    a restart compares against earlier batches only and rewrites the same rows.
    """
    from tablewright.plans.wine import buyers, places, sales

    buyer_schema = StructType([schema[c] for c in ("nb", "nom", "prenom", "type")])
    place_schema = StructType([schema[c] for c in ("lieu", "region")])

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(sales(batch), f"{tables_dir}/sale", batch_id)
        for name, rows, row_schema in (("buyer", buyers(batch), buyer_schema),
                                       ("place", places(batch), place_schema)):
            known = read_batches(spark, f"{tables_dir}/{name}", row_schema, before=batch_id).drop(BATCH_COL)
            write_batch(rows.subtract(known), f"{tables_dir}/{name}", batch_id)

    exports = _source(spark, source_dir, schema, files_per_batch)
    writer = exports.writeStream.foreachBatch(apply)
    return _start(writer, f"{tables_dir}/_checkpoint", available_now, "sales_incremental_load")


def loaded_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """One of the loaded tables (sale, buyer or place) without the batch column."""
    return read_batches(spark, f"{tables_dir}/{name}", schema).drop(BATCH_COL)


# ---------------------------------------------------------------- buyer history

BUYER = ["nb", "nom", "prenom", "type"]


def buyer_history_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Add arriving dated sales exports to the buyer history, in any order of arrival.

    Each batch stores its distinct buyer rows with their first and last export
    date; the history is the merge of all batches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("nb").isNotNull()).groupBy(*BUYER).agg(
            F.min("exported_at").alias("first_export"), F.max("exported_at").alias("last_export")),
            f"{out_dir}/history", batch_id)

    writer = _source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(apply)
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "buyer_history_stream")


def changed_buyers(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Every buyer row, with its first and last export, of buyers whose rows first appear in different exports."""
    date = schema["exported_at"].dataType
    stored = StructType([*[schema[c] for c in BUYER], StructField("first_export", date), StructField("last_export", date)])
    history = read_batches(spark, f"{out_dir}/history", stored).groupBy(*BUYER).agg(
        F.min("first_export").alias("first_export"), F.max("last_export").alias("last_export"))
    changed = history.groupBy("nb").agg(F.min("first_export").alias("low"), F.max("first_export").alias("high")) \
        .where("low < high")
    return history.join(changed, "nb", "left_semi")


# ---------------------------------------------------------------- member sessions

EVENT = ["event_id", "user_id", "ts"]


def member_sessions_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Keep each user's sessions current as events arrive, however late.

    Each batch stores its events and works out the sessions of the users it
    names again, from all their stored events: a late event may lengthen a
    session, start one in the past or join two.
    """
    stored = StructType([schema[c] for c in EVENT])

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*EVENT).where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
        write_batch(arrived, f"{out_dir}/events", batch_id)
        known = read_batches(spark, f"{out_dir}/events", stored, before=batch_id + 1)
        users = known.where(F.col(BATCH_COL) == batch_id).select("user_id").distinct()
        write_batch(user_sessions(known.join(users, "user_id", "left_semi")), f"{out_dir}/sessions", batch_id)

    writer = _source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(apply)
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "member_sessions_stream")


def current_sessions(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All sessions as of the last batch: each user's come from the latest batch that named the user."""
    user, ts = schema["user_id"].dataType, schema["ts"].dataType
    sessions = read_batches(spark, f"{out_dir}/sessions", StructType([
        StructField("user_id", user), StructField("started_at", ts), StructField("ended_at", ts),
        StructField("n_events", LongType())]))
    latest = sessions.groupBy("user_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return sessions.join(latest, ["user_id", BATCH_COL], "left_semi").drop(BATCH_COL)


# ---------------------------------------------------------------- totals by current buyer type

def _merged_buyers(parts: DataFrame) -> DataFrame:
    """One row per buyer: all bottles, and the type of the latest export that names one."""
    return parts.groupBy("nb").agg(F.sum("bottles").alias("bottles"), F.max("latest").alias("latest"))


def buyer_type_totals_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                             files_per_batch: int | None = None, available_now: bool = True):
    """Keep buyers and bottles per current buyer type up to date as dated exports arrive, in any order.

    A batch takes the buyers it names out of the totals of their old type and
    adds them, with all their bottles, to those of the new one. Totals are the
    sum of these signed changes, so sales of other buyers are never read again.
    """
    stored = _buyer_part_schema(schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sold = F.when(F.col("nv").isNotNull(), F.coalesce("qte", F.lit(0))).otherwise(0).cast("long")
        named = F.when(F.col("type").isNotNull(), F.struct("exported_at", "type"))
        write_batch(batch.where("nb IS NOT NULL").groupBy("nb").agg(F.sum(sold).alias("bottles"),
                                                                    F.max(named).alias("latest")),
                    f"{out_dir}/buyers", batch_id)
        parts = read_batches(spark, f"{out_dir}/buyers", stored, before=batch_id + 1)
        touched = parts.where(F.col(BATCH_COL) == batch_id).select("nb")
        parts = parts.join(touched, "nb", "left_semi")
        changes = _merged_buyers(parts).withColumn("sign", F.lit(1)).unionByName(
            _merged_buyers(parts.where(F.col(BATCH_COL) < batch_id)).withColumn("sign", F.lit(-1)))
        write_batch(changes.groupBy(F.col("latest.type").alias("type")).agg(
            F.sum("sign").alias("n_buyers"), F.sum(F.col("sign") * F.col("bottles")).alias("bottles")),
            f"{out_dir}/changes", batch_id)

    writer = _source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(apply)
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "buyer_type_totals_stream")


def _buyer_part_schema(schema: StructType) -> StructType:
    return StructType([schema["nb"], StructField("bottles", LongType()),
                       StructField("latest", StructType([schema["exported_at"], schema["type"]]))])


def current_type_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Buyers and bottles per current buyer type: type, n_buyers and bottles."""
    changes = read_batches(spark, f"{out_dir}/changes", StructType([
        StructField("type", StringType()), StructField("n_buyers", LongType()), StructField("bottles", LongType())]))
    return changes.groupBy("type").agg(F.sum("n_buyers").alias("n_buyers"), F.sum("bottles").alias("bottles")) \
        .where("n_buyers > 0")


# ---------------------------------------------------------------- scores of new campaigns

def campaign_scores_stream(spark: SparkSession, source_dir: str, schema: StructType, model_dir: str, out_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Score campaigns as they arrive, by the classifier saved in ``model_dir``."""
    from tablewright.plans.campaigns import score_campaigns

    model = models.load_pipeline(model_dir)
    writer = _source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(score_campaigns(model, batch), f"{out_dir}/scores", batch_id))
    return _start(writer, f"{out_dir}/_checkpoint", available_now, "campaign_scores_stream")


def campaign_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scores so far: project_id, final_status, probability and prediction."""
    return read_batches(spark, f"{out_dir}/scores", StructType([
        StructField("project_id", StringType()), StructField("final_status", IntegerType()),
        StructField("probability", DoubleType()), StructField("prediction", IntegerType())])).drop(BATCH_COL)
