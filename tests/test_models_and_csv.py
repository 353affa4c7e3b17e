"""Feature hashing against a direct MurmurHash3, model laws, and CSV round trips."""

import math
import os
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from advancescore.operators.metrics import area_under_roc
from advancescore.plans import eligibility, exports
from advancescore.plans.model_input import model_input
from advancescore.session import ensure_checkpoint_dir
from advancescore.sources.csv import csv_folder_join, csv_folder_totals, csv_named_sink, csv_scan
from advancescore.sources.ingest import import_csv_tables
from advancescore.sources.tables import SUBSCRIBER_TABLES, read_table


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    mask = 0xFFFFFFFF
    rounded = len(data) - len(data) % 4
    for i in range(0, rounded, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[rounded:]
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def expected_slots(row, columns, width):
    acc = {}
    for c in columns:
        v = row[c]
        if v is None:
            continue
        term, value = (f"{c}={v}", 1.0) if isinstance(v, str) else (c, float(v))
        slot = murmur3_32(term.encode("utf-8")) % width
        acc[slot] = acc.get(slot, 0.0) + value
    return sorted((i, v) for i, v in acc.items() if v != 0.0)


def test_model_input_rows_need_key_amount_and_status(spark, small_dir):
    mi = model_input(spark, small_dir)
    assert mi.where(F.col("ISDN").isNull() | F.col("AMOUNT").isNull() | F.col("STATUS").isNull()).count() == 0
    assert mi.where((F.col("AMOUNT_TOPUP_MONTH_CHECK") < 0) | (F.col("AMOUNT_TOPUP_MONTH_CHECK") > 3)).count() == 0


def test_named_sink_round_trip_keeps_text_and_nulls(spark, tmp_path):
    # Made-up rows for the test: blanks, commas, quotes, NULLs and an empty string.
    rows = [("84000000001", " F", 1, "PKG_1,PROMO \"x\""), (None, None, None, None), ("84000000002", "", 2, "PKG_2")]
    df = spark.createDataFrame(rows, "ISDN string, SEX string, N long, CODE string")
    folder = tmp_path / "out"
    folder.mkdir()
    (folder / "keep.txt").write_text("untouched")
    path = csv_named_sink(df, str(folder), "people.csv")
    first = csv_scan(spark, path, schema=df.schema).collect()
    assert Counter(tuple(r) for r in first) == Counter(rows)
    smaller = df.where("N = 1")
    path = csv_named_sink(smaller, str(folder), "people.csv")
    assert sorted(os.listdir(folder)) == ["keep.txt", "people.csv"]
    assert (folder / "keep.txt").read_text() == "untouched"
    back = csv_scan(spark, path, schema=df.schema).collect()
    assert Counter(tuple(r) for r in back) == Counter([rows[0]])


def test_folder_join_orders_files_and_rejects_repeated_tags(spark, tmp_path):
    folder = tmp_path / "monthly"
    folder.mkdir()
    (folder / "a_201912_v3.csv").write_text("isdn,n\nx,2\ny,3\n")
    (folder / "a_201911_v3.csv").write_text("isdn,n\nx,1\n")
    with pytest.raises(ValueError):
        csv_folder_join(spark, str(folder), "isdn", schema="isdn string, n long")
    good = tmp_path / "good"
    good.mkdir()
    (good / "a_201912.csv").write_text("isdn,n\nx,2\ny,3\n,9\n")
    (good / "a_201911.csv").write_text("isdn,n\nx,1\nx,5\n")
    joined = csv_folder_join(spark, str(good), "isdn", schema="isdn string, n long")
    assert joined.columns == ["isdn", "n_201911", "n_201912"]
    assert Counter(tuple(r) for r in joined.collect()) == Counter(
        [("x", 1, 2), ("x", 5, 2), ("y", None, 3), (None, None, 9)]
    )
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "notes.txt").write_text("no csv here")
    with pytest.raises(FileNotFoundError):
        csv_folder_join(spark, str(empty), "isdn")


def test_named_sink_multi_part_output(spark, tmp_path):
    df = spark.range(0, 1000).selectExpr("CAST(id AS STRING) AS ISDN", "id % 7 AS N").repartition(4)
    path = csv_named_sink(df, str(tmp_path), "parts", single_file=False)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) > 1
    back = csv_scan(spark, path, schema=df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
    with pytest.raises(FileExistsError):
        csv_named_sink(df, str(tmp_path), "parts", single_file=False)
    assert [f for f in os.listdir(tmp_path) if f.startswith(".staging")] == []


def test_folder_totals_give_one_row_per_key(spark, tmp_path):
    (tmp_path / "t_201911.csv").write_text("isdn,n\nx,1\nx,5\n,7\n")
    (tmp_path / "t_201912.csv").write_text("isdn,n\nx,2\nx,2\ny,3\n")
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        totals = csv_folder_totals(spark, folder, "isdn", ["n"], schema="isdn string, n long")
        assert sorted(map(tuple, totals.collect())) == [("x", 6, 4), ("y", None, 3)]


def test_one_named_file_is_written_and_read_by_many_tasks(spark, tmp_path):
    df = spark.range(0, 4000, numPartitions=4).selectExpr("IF(id % 5 = 0, NULL, concat(' k,', id)) AS ISDN", "id AS N", "spark_partition_id() AS TASK")
    back = exports.export_and_read_back(df, str(tmp_path), "all.csv")
    assert os.listdir(tmp_path) == ["all.csv"]
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    assert {r.TASK for r in back.select("TASK").distinct().collect()} == {0, 1, 2, 3}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert back.select("*").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_export_without_rows_has_its_header(spark, tmp_path):
    df = spark.range(3).selectExpr("CAST(id AS STRING) AS ISDN", "id AS N").where("N > 5")
    assert exports.export_and_read_back(df, str(tmp_path), "none.csv").collect() == []
    assert (tmp_path / "none.csv").read_text().strip() == "ISDN,N"


def test_export_round_trip_keeps_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("a", "one\ntwo"), ("b", None)], "ISDN string, CODE string")
    assert sorted(map(tuple, exports.export_and_read_back(df, str(tmp_path), "x.csv").collect())) == [("a", "one\ntwo"), ("b", None)]


def test_an_export_marks_rows_with_line_breaks_as_it_stores_them(spark, tmp_path):
    # Made-up rows for the test: one comes twice, one has no values at all, one holds a line break.
    rows = [("a", 1), ("a", 1), (None, None), ("", 2), ("one\rtwo", 3)]
    scratch = ensure_checkpoint_dir(spark).removeprefix("file:")
    for name, some in (("plain.csv", rows[:4]), ("broken.csv", rows)):
        df, before = spark.createDataFrame(some, "ISDN string, N long"), set(os.listdir(scratch))
        assert Counter(map(tuple, exports.export_and_read_back(df, str(tmp_path), name).collect())) == Counter(some)
        (kept,) = set(os.listdir(scratch)) - before
        marked = spark.read.parquet(f"{scratch}/{kept}/rows").where("_line_break").select("ISDN", "N")
        assert list(map(tuple, marked.collect())) == some[4:]


def test_rule_lift_on_hand_built_requests(spark):
    rows = [("p", 1, 1, 5, 1)] * 3 + [("p", 1, 0, 5, 0)] + [("p", 0, 1, 5, 0)] * 3 + [("p", 0, 0, 5, 1)] + [("p", 1, 1, 0, 0)] * 9 + [("q", 1, None, None, 0)]
    df = spark.createDataFrame(rows, "SEGMENT string, a int, b int, AMOUNT long, STATUS int")
    got = {(r.SEGMENT, r.RULE): tuple(r)[2:] for r in eligibility.rule_lift(df, ["a", "b"]).collect()}
    assert got["p", "a"] == (4, 4, 0.75, 0.25, 3.0, 1)
    assert got["p", "b"] == (6, 2, 0.5, 0.5, 1.0, 2)
    assert got["q", "a"] == got["q", "b"] == (0, 0, None, None, None, None)


def test_jobs_give_the_same_from_csv_extracts(spark, small_dir, tmp_path):
    for name in SUBSCRIBER_TABLES:
        csv_named_sink(read_table(spark, small_dir, name), str(tmp_path / "csv"), f"{name}.csv")
    import_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    one, two = (eligibility.rule_flags(spark, d) for d in (small_dir, str(tmp_path / "tables")))
    assert one.schema == two.schema
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0
