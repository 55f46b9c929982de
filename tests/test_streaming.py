"""Streaming jobs resume after a stop, never double count, and equal their batch counterparts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablewright.operators import text
from tablewright.streaming import jobs
from tablewright.streaming.sinks import read_batches, write_batch


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_word_counts_resume_without_recounting(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "file string, line_no long, value string"
    first = spark.createDataFrame([("a", 1, "Le chat  le"), ("a", 2, "")], schema)
    second = spark.createDataFrame([("b", 1, "LE chien\tle")], schema)
    first.write.parquet(f"{src}/part=1")
    jobs.word_count_stream(spark, src, first.schema.add("part", IntegerType()), out)
    jobs.word_count_stream(spark, src, first.schema.add("part", IntegerType()), out)  # nothing new: no change
    assert _counts(jobs.current_word_counts(spark, out)) == {"le": 2, "chat": 1}
    second.write.parquet(f"{src}/part=2")
    jobs.word_count_stream(spark, src, first.schema.add("part", IntegerType()), out)
    got = _counts(jobs.current_word_counts(spark, out))
    assert got == _counts(text.word_count_whitespace(first.unionByName(second)))


def test_replayed_batch_overwrites_itself(spark, tmp_path):
    root = str(tmp_path / "sink")
    rows = spark.createDataFrame([("x", 1)], "word string, count long")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)
    write_batch(rows.withColumn("count", F.lit(2).cast("long")), root, 1)
    stored = read_batches(spark, root, rows.schema)
    assert stored.count() == 2
    assert read_batches(spark, root, rows.schema, before=1).count() == 1


def test_incremental_sales_load_merges_dimensions(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "tables")
    # Made-up export rows: a repeated sale, a buyer without purchase, a NULL buyer number.
    schema = ("nv long, cru string, degre double, mill int, dates string, lieu string, qte long, nb long, "
              "nom string, prenom string, type string, region string")
    part1 = spark.createDataFrame([
        (1, "A", 12.0, 1980, "1983-01-01", "Paris", 5, 7, "X", "Y", "gros", "IDF"),
        (1, "A", 12.0, 1980, "1983-01-01", "Paris", 5, 7, "X", "Y", "gros", "IDF"),
        (None, None, None, None, None, None, None, 8, "Z", "W", None, None)], schema)
    part2 = spark.createDataFrame([
        (2, "B", 11.0, 1981, "02/03/1984", "Lyon", 3, None, "Q", "R", "petit", "ARA"),
        (1, "A", 12.0, 1980, "1983-01-01", "Paris", 1, 7, "X", "Y", "gros", "IDF")], schema)
    part1.write.parquet(f"{src}/part=1")
    full_schema = part1.schema.add("part", IntegerType())
    jobs.sales_incremental_load(spark, src, full_schema, out)
    part2.write.parquet(f"{src}/part=2")
    jobs.sales_incremental_load(spark, src, full_schema, out)
    jobs.sales_incremental_load(spark, src, full_schema, out)
    sale = jobs.loaded_table(spark, out, "sale", part1.select("nv", "nb", "qte", "dates", "lieu").schema)
    buyer = jobs.loaded_table(spark, out, "buyer", part1.select("nb", "nom", "prenom", "type").schema)
    place = jobs.loaded_table(spark, out, "place", part1.select("lieu", "region").schema)
    assert sale.count() == 4
    assert sorted(r["nb"] for r in buyer.collect()) == [7, 8]
    assert sorted(r["lieu"] for r in place.collect()) == ["Lyon", "Paris"]


def test_live_feed_handles_lowered_scores_and_late_old_versions(spark, tmp_path):
    import datetime
    from tablewright.operators import social
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "post_id long, user_id long, likes long, created_at timestamp_ntz, ingested_at timestamp_ntz"
    t = datetime.datetime(2020, 1, 1)

    def at(hours):
        return t + datetime.timedelta(hours=hours)

    # Made-up posts of author 9: with k=2 the top is posts 1 and 2, then post 1 loses its likes and
    # post 3 must move in; an old version of post 4 arrives after its newer version.
    batches = [
        [(1, 9, 50, at(0), at(1)), (2, 9, 40, at(0), at(1)), (3, 9, 30, at(0), at(1)), (4, 9, 5, at(0), at(1))],
        [(1, 9, 1, at(0), at(5)), (4, 9, 2, at(0), at(6))],
        [(4, 9, 99, at(0), at(2))],
    ]
    friendships = spark.createDataFrame([(7, 9, "connected")], "user_id1 long, user_id2 long, status string")
    full_schema = None
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        df.write.parquet(f"{src}/part={i}")
        full_schema = df.schema.add("part", IntegerType())
        jobs.ranked_feed_stream(spark, src, full_schema, out, k=2)
    got = [(r["rank"], r["post_id"], r["likes"]) for r in
           jobs.current_ranked_feed(spark, out, friendships, k=2).where("viewer_id = 7").orderBy("rank").collect()]
    everything = spark.createDataFrame([r for rows in batches for r in rows], schema)
    expected = social.ranked_feed(social.latest_versions(everything), social.friend_pairs(friendships), 2)
    assert got == [(r["rank"], r["post_id"], r["likes"]) for r in expected.where("viewer_id = 7").orderBy("rank").collect()]
    assert got == [(1, 2, 40), (2, 3, 30)]


def test_buyer_history_does_not_depend_on_arrival_order(spark, tmp_path):
    # Made-up exports that arrive latest first; buyer 1 changes its type, buyer 2 never changes.
    schema = "exported_at timestamp_ntz, nb long, nom string, prenom string, type string"
    days = [datetime.datetime(2020, month, 1) for month in (3, 2, 1)]
    for i, day in enumerate(days):
        rows = [(day, 1, "A", "a", "gros" if day.month == 3 else None), (day, 2, "B", "b", "petit"), (day, None, "C", "c", None)]
        table = spark.createDataFrame(rows, schema)
        table.write.mode("append").parquet(str(tmp_path / "in"))
        jobs.buyer_history_stream(spark, str(tmp_path / "in"), table.schema, str(tmp_path / "out"))
    got = {tuple(r) for r in jobs.changed_buyers(spark, str(tmp_path / "out"), table.schema).collect()}
    assert got == {(1, "A", "a", None, days[2], days[1]), (1, "A", "a", "gros", days[0], days[0])}
