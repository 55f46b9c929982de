"""Sessions, totals by current type, records of unknown shape and the forest report. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.operators import records
from tablewright.operators.sessions import user_sessions
from tablewright.plans import cover
from tablewright.streaming import jobs

START = datetime.datetime(2024, 3, 31, 0, 10)
EVENTS = "event_id long, user_id long, ts timestamp_ntz"


def made_up_events(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    rows = [(i, r.choice([1, 1, 1, 2, 3, None]), START + datetime.timedelta(minutes=r.choice([0, 29, 30, 31, 61]) * r.randint(0, 40),
                                                                          seconds=r.choice([0, 0, 1]))) for i in range(n)]
    rows += [(n, 9, START), (n, 9, START + datetime.timedelta(minutes=20)), (n, 9, START + datetime.timedelta(hours=5)),
             (n + 1, 9, None)]
    return rows + rows[:5]


def plain_sessions(rows) -> set[tuple]:
    times = defaultdict(list)
    for event, user, ts in rows:
        if user is not None and ts is not None:
            times[user].append((ts, event))
    found = set()
    for user, events in times.items():
        events.sort()
        session = []
        for ts, event in [*events, (datetime.datetime.max, None)]:
            if session and ts - session[-1][0] > datetime.timedelta(minutes=30):
                found.add((user, session[0][0], session[-1][0], len({e for _, e in session})))
                session = []
            session.append((ts, event))
    return found


def test_sessions_match_a_plain_pass_over_each_user(spark):
    for seed, n in ((1, 5), (2, 60), (3, 200)):
        rows = made_up_events(seed, n)
        assert {tuple(r) for r in user_sessions(spark.createDataFrame(rows, EVENTS)).collect()} == plain_sessions(rows)


def arrivals(spark, rows, schema: str, batches: list[list[int]], root: str, run) -> None:
    """Write some rows, run the stream until it stops, write more, run it again."""
    for numbers in batches:
        spark.createDataFrame([rows[i] for i in numbers], schema).write.mode("append").parquet(f"{root}/incoming")
        run(f"{root}/incoming", f"{root}/out")


def test_late_events_correct_earlier_sessions(spark, tmp_path):
    rows = made_up_events(4, 90)
    order = random.Random(5).sample(range(len(rows)), len(rows))
    schema = spark.createDataFrame([], EVENTS).schema
    arrivals(spark, rows, EVENTS, [order[:30], order[30:31], order[31:]], str(tmp_path),
             lambda source, out: jobs.member_sessions_stream(spark, source, schema, out))
    found = jobs.current_sessions(spark, f"{tmp_path}/out", schema).collect()
    assert len(found) == len(plain_sessions(rows)) and {tuple(r) for r in found} == plain_sessions(rows)


def test_bottles_move_when_a_buyer_changes_type(spark, tmp_path):
    day = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(day[0], 1, 10, 7, "petit"), (day[0], 1, 10, 7, "petit"), (day[0], None, None, 8, None),
            (day[2], 2, None, 7, "gros"), (day[2], 2, 4, 9, "gros"), (day[2], 3, 5, None, "gros"),
            (day[1], 1, 3, 7, "moyen"), (day[1], 1, 2, 8, "petit"),          # arrives late
            (day[3], 4, 1, 7, None), (day[3], None, 50, 9, "moyen"), (day[3], 4, 1, 9, "petit")]
    kinds = "exported_at timestamp_ntz, nv long, qte long, nb long, type string"
    schema = spark.createDataFrame([], kinds).schema
    seen = []

    def run(source, out):
        jobs.buyer_type_totals_stream(spark, source, schema, out)
        seen.append({tuple(r) for r in jobs.current_type_totals(spark, out).collect()})

    arrivals(spark, rows, kinds, [[0, 1, 2], [3, 4, 5], [6, 7], [8, 9, 10]], str(tmp_path), run)
    assert seen == [{("petit", 1, 20), (None, 1, 0)}, {("gros", 2, 24), (None, 1, 0)}, {("gros", 2, 27), ("petit", 1, 2)},
                    {("gros", 1, 24), ("petit", 2, 7)}]
    run(f"{tmp_path}/incoming", f"{tmp_path}/out")    # nothing new arrived
    assert seen[-1] == seen[-2]


def test_records_of_unknown_shape_keep_every_field(spark):
    bodies = ['{"recordid": "a", "fields": {"x": 1, "y": " t ", "only here": true, "n": null}}',
              '{"recordid": "b", "fields": {"x": "1", "y": "", "o": {"k": [1, "z"]}, "l": [], "big": 123456789012345678}}',
              '{"recordid": "c", "fields": {}}', '{"recordid": "d"}', "no JSON", None,
              '{"recordid": "e", "fields": {"x": 12.5, "q\\"é": "line\\nbreak"}}']
    flat = records.flatten_unknown_records(spark.createDataFrame([(b,) for b in bodies], "body string"), "body")
    assert {tuple(r) for r in flat.where("field IS NOT NULL").collect()} == {
        ("a", "x", "number", "1"), ("a", "y", "string", " t "), ("a", "only here", "boolean", "true"),
        ("a", "n", "null", None), ("b", "x", "string", "1"), ("b", "y", "string", ""),
        ("b", "o", "object", '{"k":[1,"z"]}'), ("b", "l", "array", "[]"), ("b", "big", "number", "123456789012345678"),
        ("e", "x", "number", "12.5"), ("e", 'q"é', "string", "line\nbreak")}
    assert flat.where("field IS NULL").count() == 0
    report = {tuple(r) for r in records.field_report(flat).where(F.col("field") == "x").collect()}
    assert report == {("x", "number", 2), ("x", "string", 1)}


def test_forest_report_compares_all_pairs_on_the_same_plots(spark, sf001):
    report = cover.forest_sensitivity_report(spark, sf001, trees=(3, 10), depths=(2, 10)).collect()
    assert sorted((r.num_trees, r.max_depth) for r in report) == [(3, 2), (3, 10), (10, 2), (10, 10)]
    chosen = [r for r in report if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_accuracy == max(r.cv_accuracy for r in report)
    assert chosen[0].max_depth == 10 and chosen[0].validation_accuracy >= 0.65
    assert all(0.3 < r.cv_accuracy < 1 and abs(r.cv_accuracy - r.validation_accuracy) < 0.15 for r in report)
