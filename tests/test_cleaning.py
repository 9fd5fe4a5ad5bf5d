# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.sources.raw import MissingColumnsError, scan_raw
from tests.helpers import raw_frame

# Four delivered rows: a valid row, its exact copy, a bad date and an out-of-range age.
REFERENCE_ROWS = [
    ("1", "2024-01-01", "C1", "male", "25", "electronics", "2", "100", "1"),
    ("1", "2024-01-01", "C1", "male", "25", "electronics", "2", "100", "1"),
    ("2", "bad-date", "C2", "female", "30", "beauty", "1", "50", "50"),
    ("3", "2024-01-02", "C3", "female", "-1", "clothing", "1", "20", "20"),
]


def counters(spark, rows, **kw):
    return cleaning.quality_counters(raw_frame(spark, rows, **kw)).first().asDict()


def test_reference_cleaning_example(spark):
    raw = raw_frame(spark, REFERENCE_ROWS)
    clean = cleaning.clean_transactions(raw).collect()
    assert len(clean) == 1
    row = clean[0]
    assert row.total_amount == 200.0
    assert (row.gender, row.product_category, row.age_group, row.month, row.year) == ("Male", "Electronics", "18-25", 1, 2024)
    assert counters(spark, REFERENCE_ROWS) == {
        "total_rows_input": 4,
        "duplicate_rows_dropped": 1,
        "rows_dropped_null_required": 1,
        "rows_dropped_type_conversion": 0,
        "rows_dropped_business_rules": 1,
        "rows_output_clean": 1,
        "total_rows_dropped": 3,
    }


def test_unparseable_values_are_equal_after_parsing(spark):
    rows = [
        ("5", "x", "C1", "Male", "30", "Toys", "1", "2", "2"),
        ("5", "y", "C1", "Male", "30", "Toys", "1", "2", "2"),
    ]
    c = counters(spark, rows)
    assert (c["duplicate_rows_dropped"], c["rows_dropped_null_required"], c["rows_output_clean"]) == (1, 1, 0)


def test_copies_compare_numbers_by_value_and_text_exactly(spark):
    rows = [
        ("5", "2024-01-01", "C1", "male", "30", "Toys", "2", "2", "4"),
        ("5", "2024-01-01", "C1", "male", "30", "Toys", "2.0", "2", "4"),
        ("5", "2024-01-01", "C1", "Male", "30", "Toys", "2", "2", "4"),
    ]
    c = counters(spark, rows)
    assert (c["duplicate_rows_dropped"], c["rows_output_clean"]) == (1, 2)


def test_missing_tokens_and_bad_numbers_count_as_missing(spark):
    rows = [
        ("1", "2024-01-01", "NA", "Male", "30", "Toys", "1", "2", "2"),
        ("2", "2024-01-01", "null", "Male", "30", "Toys", "1", "2", "2"),
        ("3", "2024-01-01", "", "Male", "30", "Toys", "1", "2", "2"),
        ("4", "2023-02-30", "C4", "Male", "30", "Toys", "1", "2", "2"),
        ("5", "2024-01-01", "C5", "Male", "30", "Toys", "1d", "2", "2"),
        ("6", "2024-01-01", "C6", "Male", "30", "Toys", "1,000", "2", "2"),
        ("7", "2024-01-01", "C7", "Male", "30", "Toys", "1", "2", "oops"),
        ("8", "2024-01-01", "C8", None, "30", "Toys", "1", "2", "2"),
    ]
    c = counters(spark, rows)
    assert c["rows_dropped_null_required"] == 8 and c["rows_output_clean"] == 0


@pytest.mark.parametrize(
    "age, quantity, price, kept",
    [
        ("0", "0", "0", True),
        ("120", "1000", "100000", True),
        ("30", "2.5", "10", True),
        ("120.1", "1", "1", False),
        ("30", "-1", "1", False),
        ("30", "1001", "1", False),
        ("30", "1", "100000.01", False),
        ("inf", "1", "1", False),
    ],
)
def test_range_rules_are_inclusive(spark, age, quantity, price, kept):
    rows = [("1", "2024-01-01", "C1", "Male", age, "Toys", quantity, price, "0")]
    c = counters(spark, rows)
    assert c["rows_output_clean"] == (1 if kept else 0)
    assert c["rows_dropped_business_rules"] == (0 if kept else 1)


def test_spaces_only_label_survives_as_empty_text(spark):
    rows = [("1", "2024-01-01", "C1", "  ", "30", "toys\t", "1", "2", "2")]
    row = cleaning.clean_transactions(raw_frame(spark, rows)).first()
    assert (row.gender, row.product_category) == ("", "Toys")


def test_quarantine_holds_every_rejected_row_once(spark):
    raw = raw_frame(spark, REFERENCE_ROWS + [("9", "2024-01-03", "NA", "x", "1", "y", "1", "1", "1")])
    q = cleaning.quarantine_rejected_rows(raw)
    reasons = sorted((r.arrival_seq, r.drop_reason, r.customer_id) for r in q.collect())
    assert reasons == [(2, "duplicate", "C1"), (3, "null_required", "C2"), (4, "business_rule", "C3"), (5, "null_required", "NA")]
    clean = {r.arrival_seq for r in cleaning.clean_transactions(raw).collect()}
    assert clean | {r[0] for r in reasons} == {1, 2, 3, 4, 5}


def test_counters_do_not_depend_on_row_order(spark):
    raw = raw_frame(spark, REFERENCE_ROWS)
    shuffled = raw.orderBy(F.rand(7)).repartition(3)
    assert cleaning.quality_counters(raw).collect() == cleaning.quality_counters(shuffled).collect()


def test_first_copy_is_the_lowest_arrival(spark):
    raw = raw_frame(spark, REFERENCE_ROWS).withColumn("arrival_seq", F.lit(100) - F.col("arrival_seq"))
    dup = cleaning.drop_exact_duplicates(raw).orderBy("arrival_seq").collect()
    assert [(r.arrival_seq, r.copies) for r in dup] == [(96, 1), (97, 1), (98, 2)]


def test_copies_in_other_files_are_not_duplicates_per_file(spark):
    a = raw_frame(spark, REFERENCE_ROWS[:1], source_file="a.csv")
    b = raw_frame(spark, REFERENCE_ROWS[:1], source_file="b.csv").withColumn("arrival_seq", F.lit(2).cast("bigint"))
    raw = a.unionByName(b)
    per_file = {r.source_file: r.duplicate_rows_dropped for r in cleaning.quality_counters_by_file(raw).collect()}
    assert per_file == {"a.csv": 0, "b.csv": 0}
    assert cleaning.quality_counters(raw).first().duplicate_rows_dropped == 1


def test_simple_cleaner_compares_raw_text_and_keeps_bad_totals(spark):
    rows = [
        ("1", "2024-01-01", "C1", "male", "25", "toys", "2", "10", "20"),
        ("1", "2024-01-01", "C1", "male", "25", "toys", "2.0", "10", "20"),
        ("2", "2024-01-01", "C2", "male", "25", "toys", "1", "10", "oops"),
    ]
    raw = raw_frame(spark, rows)
    simple = cleaning.clean_simple(raw).orderBy("arrival_seq").collect()
    assert [r.arrival_seq for r in simple] == [1, 2, 3]
    assert "month" not in cleaning.clean_simple(raw).columns
    assert [r.arrival_seq for r in cleaning.clean_transactions(raw).orderBy("arrival_seq").collect()] == [1]


def test_non_integer_transaction_id_fails_the_job(spark):
    rows = [("12.5", "2024-01-01", "C1", "Male", "30", "Toys", "1", "2", "2")]
    with pytest.raises(Exception, match="not an integer"):
        cleaning.clean_transactions(raw_frame(spark, rows)).collect()


def test_missing_columns_are_all_named(spark):
    raw = raw_frame(spark, REFERENCE_ROWS).drop("age", "gender")
    with pytest.raises(MissingColumnsError) as err:
        scan_raw(raw)
    assert str(err.value) == "Missing required columns: gender, age"


def test_columns_are_bound_by_name(spark):
    raw = raw_frame(spark, REFERENCE_ROWS)
    reordered = raw.select(list(reversed(raw.columns))).withColumn("extra", F.lit("x"))
    assert scan_raw(reordered).collect() == scan_raw(raw).collect()


def test_rejected_rows_are_found_before_any_text_is_shuffled(spark):
    # Made-up rows: a clean one with two copies, one without a usable date, and another clean one.
    fields = ("C1", "male", "30", "toys", "1", "10", "10")
    raw = raw_frame(spark, [("1", "2024-01-01", *fields)] * 3 + [("2", "oops", *fields), ("3", "2024-01-02", *fields)])
    tagged = cleaning.tagged_groups(raw).localCheckpoint()
    rest = cleaning.without_clean_firsts(raw, tagged)
    assert sorted(r.arrival_seq for r in rest.collect()) == [2, 3, 4]
    plan = rest._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]
    assert shuffled and all("Aggregate" in line and "sale_date" not in line for line in shuffled)  # the bitmaps alone


def test_rejected_text_is_not_shuffled_to_find_its_reason(spark):
    # Made-up rows: a clean one with a copy, one without a usable date, and one with an impossible age.
    fields = ("C1", "male", "30", "toys", "1", "10", "10")
    raw = raw_frame(spark, [("1", "2024-01-01", *fields)] * 2 + [("2", "oops", *fields), ("3", "2024-01-02", "C1", "male", "300", *fields[3:])])
    rejected = cleaning.rejected_rows(raw, cleaning.tagged_groups(raw).localCheckpoint())
    assert sorted((r.arrival_seq, r.drop_reason) for r in rejected.collect()) == [(2, "duplicate"), (3, "null_required"), (4, "business_rule")]
    plan = rejected._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]
    assert shuffled and all("Aggregate" in line and "sale_date" not in line for line in shuffled)  # the bitmaps alone
