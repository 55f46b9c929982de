"""Round trips through the readers and writers, and view / snapshot behaviour in the catalog."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tablewright.operators import relational as rel
from tablewright.operators import tables
from tablewright.sources import io


def test_csv_round_trip_single_file(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, -1.0)], "id long, name string, x double")
    out = str(tmp_path / "csv")
    io.sink_csv(df, out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    back = io.scan_csv(spark, out, "id long, name string, x double")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = io.scan_csv(spark, out)
    assert dict(inferred.dtypes)["id"] == "int" and dict(inferred.dtypes)["x"] == "double"


def test_parquet_and_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("line one",), ("",), ("deux\tmots",)], "value string")
    io.sink_parquet(df, str(tmp_path / "pq"))
    assert sorted(io.scan_parquet(spark, str(tmp_path / "pq")).collect()) == sorted(df.collect())
    (tmp_path / "t.txt").write_text("alpha beta\n\ngamma\n", encoding="utf-8")
    assert [r.value for r in io.scan_text(spark, str(tmp_path / "t.txt")).collect()] == ["alpha beta", "", "gamma"]


def test_sheets_are_stacked_by_name_with_markers_as_null(spark, tmp_path):
    # Made-up sheet exports: different columns per sheet, 'nc' markers and a mixed-case subtotal row.
    (tmp_path / "a.csv").write_text("profession,departement,practitioners\n"
                                    "01- Doc,75- Paris,12\n02- Doc,2A- Corse,nc\nTOTAL,,12\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("profession,departement,fees\n03- Nurse,971- Guadeloupe,10.5\n"
                                    "03- Nurse,Sous-Total,10.5\n", encoding="utf-8")
    stacked = io.scan_sheets(spark, {"A": str(tmp_path / "a.csv"), "B": str(tmp_path / "b.csv")})
    assert set(stacked.columns) == {"profession", "departement", "practitioners", "fees", "sheet"}
    assert stacked.count() == 5
    assert stacked.where(F.col("practitioners").isNull() & (F.col("sheet") == "A")).count() == 1
    clean = rel.drop_total_rows(stacked, ["profession", "departement"])
    assert sorted(r["departement"] for r in clean.collect()) == ["2A- Corse", "75- Paris", "971- Guadeloupe"]


def test_view_follows_changes_and_snapshot_does_not(spark, tmp_path):
    base = io.create_table(spark, "people_t", "id long, kind string", [(1, "a"), (2, "b"), (3, None)],
                           path=str(tmp_path / "people"))
    assert base.count() == 3
    view = tables.create_view(spark, "kind_a_v", "SELECT * FROM people_t WHERE kind = 'a'")
    frozen = tables.snapshot(spark, "kind_a_v", "kind_a_snap", str(tmp_path / "snap"))
    keys = spark.createDataFrame([(2,), (3,)], "id long")
    tables.update_where(spark, "people_t", keys, "id", {"kind": F.lit("a")}, str(tmp_path / "staging"))
    tables.insert_rows(spark, "people_t", [(4,)], columns=["id"])
    assert spark.table("kind_a_v").count() == 3
    assert frozen.count() == 1 and spark.table("kind_a_snap").count() == 1
    assert spark.table("people_t").where(F.col("kind").isNull()).count() == 1
    drift = {r["relation"]: (r["n_match"], r["n_rows"]) for r in tables.compare_snapshot(
        {"view": spark.table("kind_a_v"), "snapshot": spark.table("kind_a_snap")}, F.col("id") > 1).collect()}
    assert drift == {"view": (2, 3), "snapshot": (0, 1)}
    tables.drop_relation(spark, "kind_a_v")
    tables.drop_relation(spark, "kind_a_snap")
    assert not spark.catalog.tableExists("kind_a_v") and not spark.catalog.tableExists("kind_a_snap")
    assert view.columns == ["id", "kind"]


def test_first_column_aligned_across_sheets(spark, tmp_path):
    # Made-up sheets whose first column is named differently.
    (tmp_path / "x.csv").write_text("SPECIALITE,n\nA,1\n", encoding="utf-8")
    (tmp_path / "y.csv").write_text("PROFESSION,n\nB,2\n", encoding="utf-8")
    df = io.scan_sheets(spark, {"x": str(tmp_path / "x.csv"), "y": str(tmp_path / "y.csv")}, first_col="profession")
    assert sorted((r["profession"], r["sheet"]) for r in df.collect()) == [("A", "x"), ("B", "y")]


def test_sheet_by_position_with_two_header_lines(spark, tmp_path):
    # Made-up sheets with a title line; a group name stands only above its first column.
    for i in range(2):
        (tmp_path / f"{i}.csv").write_text(f'Title\n,,h,,f\ncode,name,young,old,young\n01,"Ain, {i}",1,,3\n2A,Corse,4,5,6\n',
                                           encoding="utf-8")
    sheet = io.scan_sheet(spark, [str(tmp_path / "0.csv"), str(tmp_path / "1.csv")], 1, title_lines=1, header_lines=2)
    assert sheet.columns == ["code", "name", "h_young", "h_old", "f_young"]
    assert sorted(tuple(r) for r in sheet.collect()) == [("01", "Ain, 1", "1", None, "3"), ("2A", "Corse", "4", "5", "6")]


def test_campaign_csv_keeps_odd_text(spark, tmp_path):
    # Made-up campaign cells with quotes, backslashes, line breaks and outer spaces.
    from tablewright.plans import campaigns

    header = ",".join(campaigns.CAMPAIGN_SCHEMA.names)
    (tmp_path / "in.csv").write_text(f'{header}\np1," a ""b"", \\c\nd ",,12.9,k,False,US,USD,1,2,3,,n/a,1\n', encoding="utf-8")
    loaded = campaigns.load_campaign_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert tuple(loaded.first()) == ("p1", ' a "b", \\c\nd ', None, 12, "k", "False", "US", "USD", 1, 2, 3, None, None, 1)
    report = spark.read.parquet(str(tmp_path / "out" / "report")).collect()
    assert {r["column_name"]: r["data_type"] for r in report}["deadline"] == "bigint" and {r["n_rows"] for r in report} == {1}
