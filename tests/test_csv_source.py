# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).
import csv
import os
import random

import pytest

from salesmart.operators import cleaning
from salesmart.sources.raw import DeliveryMissingError, read_delivery_csv, scan_raw

HEADER = "transaction_id,sale_date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount"


def write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_arrival_order_spans_files_and_splits(spark, tmp_path):
    a = tmp_path / "retail_0000.csv"
    b = tmp_path / "retail_0001.csv"
    write(a, [HEADER] + [f"{i},2024-01-01,C{i},male,30,toys,1,2.50,2.50" for i in range(1, 2001)])
    # Columns in another order plus an extra one; a quoted field with a doubled quote; NA tokens.
    write(b, ["note,total_amount,price_per_unit,quantity,product_category,age,gender,customer_id,sale_date,transaction_id",
              'x,5,5,1,"men""s wear",NA,female,C7,2024-01-02,9001',
              "y,5,5,1,toys,40,female,,2024-01-02,9002"])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = read_delivery_csv(spark, [str(a), str(b)])
        rows = raw.orderBy("arrival_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.arrival_seq for r in rows] == list(range(1, 2003))
    assert [int(r.transaction_id) for r in rows[:2000]] == list(range(1, 2001))
    assert rows[2000].product_category == 'men"s wear' and rows[2000].transaction_id == "9001"
    assert os.path.basename(rows[2001].source_file) == "retail_0001.csv"
    scanned = {r.transaction_id: r for r in scan_raw(raw).collect()}
    assert scanned["9001"].age is None and scanned["9002"].customer_id is None
    assert cleaning.quality_counters(raw).first().rows_output_clean == 2000


def test_delivered_text_is_not_shuffled_to_number_it(spark, tmp_path):
    write(tmp_path / "a.csv", [HEADER, "1,2024-01-01,C1,male,30,toys,1,2.50,2.50"])
    plan = read_delivery_csv(spark, str(tmp_path / "a.csv"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_are_not_shuffled_to_put_quoted_records_together(spark, tmp_path):
    write(tmp_path / "a.csv", [HEADER, '1,2024-01-01,C1,male,30,"toys', 'and games",1,2.50,2.50'])
    rows = read_delivery_csv(spark, str(tmp_path / "a.csv"), multi_line=True)
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert shuffled and not any("value#" in part for part in shuffled)
    assert [r.product_category for r in rows.collect()] == ["toys\nand games"]


def test_missing_delivery_raises(spark, tmp_path):
    with pytest.raises(DeliveryMissingError):
        read_delivery_csv(spark, str(tmp_path / "absent.csv"))


def test_quoted_line_breaks_survive_any_split(spark, tmp_path):
    rng = random.Random(2)
    pieces = ['"', '""', "\n", "\r\n", ",", " ", "é", "NA", "long text ", "\n\n"]
    names = [*HEADER.split(","), "note, with comma"]
    files = {}
    for name in ("a.csv", "b.csv"):
        files[name] = [["".join(rng.choices(pieces, k=rng.randint(0, 5))) or "x" for _ in names] for _ in range(120)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh, lineterminator="\n" if name == "a.csv" else "\r\n")
            writer.writerows([names, *files[name]])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("700", previous):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_delivery_csv(spark, str(tmp_path), multi_line=True).orderBy("arrival_seq").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        assert [r.arrival_seq for r in rows] == list(range(1, 241))
        assert [[r[n] for n in names] for r in rows] == files["a.csv"] + files["b.csv"]
