"""Reference SQL (DuckDB dialect) stating what queries of `salesmart.plans.jobs` return.

Each constant reads the job's tables as views of the same names and is named for the query
it states. They are written independently of the Spark code, from the rules in the queries'
docstrings, and the test suite compares the two. Shared steps are common table expressions.
"""

from __future__ import annotations

_MISSING = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_FIELDS = (
    "transaction_id", "sale_date", "customer_id", "gender", "age",
    "product_category", "quantity", "price_per_unit", "total_amount",
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _number(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity)') "
        f"THEN CASE WHEN starts_with({s}, '-') THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END"
    )


def _date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({x}, '0000') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS TIMESTAMP) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"AND NOT starts_with({x}, '0000') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
    )


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({_strip(x)}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), '')"
    )


def _band(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {x} < 18 THEN '<18' "
        f"WHEN {x} BETWEEN 18 AND 25 THEN '18-25' WHEN {x} BETWEEN 26 AND 35 THEN '26-35' "
        f"WHEN {x} BETWEEN 36 AND 45 THEN '36-45' WHEN {x} BETWEEN 46 AND 60 THEN '46-60' ELSE '60+' END"
    )


_SCANNED = (
    "scanned AS (SELECT arrival_seq, source_file, "
    + ", ".join(f"CASE WHEN {c} IN {_MISSING} THEN NULL ELSE {c} END AS {c}" for c in _FIELDS)
    + " FROM raw_transactions)"
)

_TYPED = (
    "typed AS (SELECT arrival_seq, source_file, transaction_id, "
    f"{_date('sale_date')} AS sale_date, customer_id, gender, {_number('age')} AS age, product_category, "
    f"{_number('quantity')} AS quantity, {_number('price_per_unit')} AS price_per_unit, "
    f"{_number('total_amount')} AS total_amount FROM scanned)"
)

_ALL_FIELDS = ", ".join(_FIELDS)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _FIELDS)
_RULES = "age BETWEEN 0 AND 120 AND quantity BETWEEN 0 AND 1000 AND price_per_unit BETWEEN 0 AND 100000"


def _groups(within: str = "") -> str:
    keys = f"{within}, {_ALL_FIELDS}" if within else _ALL_FIELDS
    return (
        f"groups AS (SELECT {keys}, min(arrival_seq) AS arrival_seq, count(*) AS copies FROM typed GROUP BY {keys}), "
        f"tagged AS (SELECT *, CASE WHEN {_ANY_NULL} THEN 'null_required' "
        f"WHEN NOT ({_RULES}) THEN 'business_rule' END AS drop_reason FROM groups)"
    )


_CLEAN = (
    "clean AS (SELECT arrival_seq, CAST(" + _strip("transaction_id") + " AS BIGINT) AS transaction_id, sale_date, "
    f"customer_id, {_title('gender')} AS gender, age, {_title('product_category')} AS product_category, quantity, "
    f"price_per_unit, quantity * price_per_unit AS total_amount, {_band('age')} AS age_group, "
    "CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year, "
    "total_amount AS stated_total FROM tagged WHERE drop_reason IS NULL)"
)

_CLEANING = f"WITH {_SCANNED}, {_TYPED}, {_groups()}, {_CLEAN}"

_COUNTERS = (
    "CAST(sum(copies) AS BIGINT) AS total_rows_input, CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows_dropped, "
    "CAST(count(*) FILTER (WHERE drop_reason = 'null_required') AS BIGINT) AS rows_dropped_null_required, "
    "CAST(0 AS BIGINT) AS rows_dropped_type_conversion, "
    "CAST(count(*) FILTER (WHERE drop_reason = 'business_rule') AS BIGINT) AS rows_dropped_business_rules, "
    "CAST(count(*) FILTER (WHERE drop_reason IS NULL) AS BIGINT) AS rows_output_clean, "
    "CAST(sum(copies) - count(*) FILTER (WHERE drop_reason IS NULL) AS BIGINT) AS total_rows_dropped"
)

_MARK = (
    "latest AS (SELECT mark_text, written_at FROM checkpoint_state ORDER BY written_at DESC LIMIT 1), "
    "mark AS (SELECT CASE WHEN " + _strip("mark_text") + " = '' THEN NULL "
    "ELSE CAST(" + _strip("mark_text") + " AS DATE) END AS mark FROM latest "
    "UNION ALL SELECT NULL WHERE NOT EXISTS (SELECT 1 FROM latest))"
)

_BATCH = (
    "batch AS (SELECT clean.* FROM clean, mark WHERE mark.mark IS NULL OR clean.sale_date > CAST(mark.mark AS TIMESTAMP))"
)

_FACT_COLUMNS = (
    "transaction_id, sale_date, customer_id, gender, age, product_category, quantity, price_per_unit, "
    "total_amount, age_group, month, year"
)

RAW_CSV_SCAN = f"WITH {_SCANNED} SELECT * FROM scanned"

PARSE_SALE_DATES = f"WITH {_SCANNED} SELECT arrival_seq, sale_date AS sale_date_text, {_date('sale_date')} AS sale_date FROM scanned"

PARSE_NUMERIC_FIELDS = (
    f"WITH {_SCANNED} SELECT arrival_seq, {_number('age')} AS age, {_number('quantity')} AS quantity, "
    f"{_number('price_per_unit')} AS price_per_unit, {_number('total_amount')} AS total_amount FROM scanned"
)

CLEAN_TRANSACTIONS = f"{_CLEANING} SELECT * EXCLUDE (stated_total) FROM clean"

QUALITY_COUNTERS = f"{_CLEANING} SELECT {_COUNTERS} FROM tagged"

QUALITY_COUNTERS_BY_FILE = (
    f"WITH {_SCANNED}, {_TYPED}, {_groups('source_file')} SELECT source_file, {_COUNTERS} FROM tagged GROUP BY source_file"
)

DROP_EXACT_DUPLICATES = f"{_CLEANING} SELECT arrival_seq, CAST(copies AS BIGINT) AS copies FROM groups"

QUARANTINE_REJECTED_ROWS = (
    f"{_CLEANING} SELECT r.arrival_seq, r.source_file, "
    + ", ".join(f"r.{c}" for c in _FIELDS)
    + ", CASE WHEN t.arrival_seq IS NULL THEN 'duplicate' ELSE t.drop_reason END AS drop_reason "
    "FROM raw_transactions r LEFT JOIN tagged t ON r.arrival_seq = t.arrival_seq "
    "WHERE t.arrival_seq IS NULL OR t.drop_reason IS NOT NULL"
)

CLEAN_SIMPLE_NO_REPORT = (
    f"WITH {_SCANNED}, firsts AS (SELECT {_ALL_FIELDS}, min(arrival_seq) AS arrival_seq FROM scanned "
    f"GROUP BY {_ALL_FIELDS}), typed AS (SELECT arrival_seq, CAST({_strip('transaction_id')} AS BIGINT) AS transaction_id, "
    f"{_date('sale_date')} AS sale_date, customer_id, gender, {_number('age')} AS age, product_category, "
    f"{_number('quantity')} AS quantity, {_number('price_per_unit')} AS price_per_unit FROM firsts WHERE NOT ({_ANY_NULL})) "
    f"SELECT arrival_seq, transaction_id, sale_date, customer_id, {_title('gender')} AS gender, age, "
    f"{_title('product_category')} AS product_category, quantity, price_per_unit, quantity * price_per_unit AS total_amount, "
    f"{_band('age')} AS age_group FROM typed WHERE sale_date IS NOT NULL AND age IS NOT NULL AND quantity IS NOT NULL "
    f"AND price_per_unit IS NOT NULL AND {_RULES}"
)

LABEL_SPELLING_VARIANTS = (
    f"WITH {_SCANNED}, pairs AS (SELECT 'gender' AS field, gender AS raw FROM scanned WHERE gender IS NOT NULL "
    "UNION ALL SELECT 'product_category', product_category FROM scanned WHERE product_category IS NOT NULL) "
    f"SELECT field, {_title('raw')} AS label, CAST(count(DISTINCT raw) AS BIGINT) AS spellings, "
    "CAST(count(*) AS BIGINT) AS row_count FROM pairs GROUP BY ALL"
)

STATED_TOTAL_MISMATCH = (
    f"{_CLEANING} SELECT arrival_seq, transaction_id, stated_total, total_amount AS recomputed_total, "
    "stated_total - total_amount AS difference FROM clean WHERE abs(stated_total - total_amount) > 0.005"
)

FIRST_ROW_PER_TRANSACTION = (
    f"{_CLEANING} SELECT transaction_id, min(arrival_seq) AS arrival_seq, CAST(count(*) AS BIGINT) AS clean_rows, "
    "CAST(count(DISTINCT (sale_date, customer_id, gender, age, product_category, quantity, price_per_unit, "
    "total_amount, age_group, month, year)) AS BIGINT) AS versions FROM clean GROUP BY transaction_id"
)

CURRENT_CHECKPOINT = (
    "WITH latest AS (SELECT mark_text, written_at FROM checkpoint_state ORDER BY written_at DESC LIMIT 1) "
    "SELECT CASE WHEN " + _strip("mark_text") + " = '' THEN NULL ELSE CAST(" + _strip("mark_text") + " AS DATE) END AS mark, "
    "written_at FROM latest UNION ALL SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM latest)"
)

BATCH_AFTER_CHECKPOINT = f"{_CLEANING}, {_MARK}, {_BATCH} SELECT arrival_seq, transaction_id, sale_date FROM batch"

LATE_ROWS_SKIPPED = (
    f"{_CLEANING}, {_MARK} SELECT c.arrival_seq, r.source_file, c.transaction_id, c.sale_date, "
    "CAST(m.mark - CAST(c.sale_date AS DATE) AS INTEGER) AS days_before_mark "
    "FROM clean c JOIN mark m ON m.mark IS NOT NULL AND c.sale_date <= CAST(m.mark AS TIMESTAMP) "
    "JOIN raw_transactions r ON r.arrival_seq = c.arrival_seq"
)

LATE_ROW_MONITOR = (
    f"WITH {_SCANNED}, d AS (SELECT arrival_seq, source_file, {_date('sale_date')} AS sale_date FROM scanned), "
    "p AS (SELECT * FROM d WHERE sale_date IS NOT NULL), "
    "w AS (SELECT *, max(sale_date) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS newest_before FROM p) "
    "SELECT arrival_seq, source_file, sale_date, newest_before, "
    "CAST(CAST(newest_before AS DATE) - CAST(sale_date AS DATE) AS INTEGER) AS days_late FROM w "
    "WHERE CAST(newest_before AS DATE) - CAST(sale_date AS DATE) > 7"
)

NEXT_CHECKPOINT = (
    f"{_CLEANING}, {_MARK}, {_BATCH}, s AS (SELECT max(sale_date) AS latest, count(*) AS n FROM batch) "
    "SELECT coalesce(CAST(s.latest AS DATE), m.mark) AS new_mark, CAST(s.n AS BIGINT) AS batch_rows, "
    "strftime(coalesce(CAST(s.latest AS DATE), m.mark), '%Y-%m-%d') AS mark_text FROM s, mark m"
)

NEW_KEYS_NOT_STORED = (
    f"{_CLEANING}, {_MARK}, {_BATCH} SELECT arrival_seq, transaction_id FROM batch "
    "WHERE transaction_id NOT IN (SELECT transaction_id FROM sales_clean)"
)


def _summary(source: str) -> str:
    return (
        f"SELECT CAST(sale_date AS DATE) AS summary_date, 'daily_total_revenue' AS metric, 'all' AS dimension, "
        f"sum(total_amount) AS value, TIMESTAMP '2025-01-01 06:00:00' AS run_timestamp FROM {source} GROUP BY 1 "
        f"UNION ALL SELECT DATE '2025-01-01', 'top_selling_category_quantity', product_category, sum(quantity), "
        f"TIMESTAMP '2025-01-01 06:00:00' FROM {source} GROUP BY product_category "
        f"UNION ALL SELECT DATE '2025-01-01', 'revenue_by_gender', gender, sum(total_amount), "
        f"TIMESTAMP '2025-01-01 06:00:00' FROM {source} GROUP BY gender "
        f"UNION ALL SELECT DATE '2025-01-01', 'revenue_by_category', product_category, sum(total_amount), "
        f"TIMESTAMP '2025-01-01 06:00:00' FROM {source} GROUP BY product_category"
    )


BATCH_SUMMARY = f"{_CLEANING}, {_MARK}, {_BATCH} {_summary('batch')}"

KEY_CONFLICT_REPORT = (
    f"{_CLEANING}, per_id AS (SELECT transaction_id, min(arrival_seq) AS first_seq, count(*) AS clean_rows, "
    "count(DISTINCT (sale_date, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount, "
    "age_group, month, year)) AS versions FROM clean GROUP BY transaction_id), "
    "diff AS (SELECT c.transaction_id, bool_or((c.sale_date, c.customer_id, c.gender, c.age, c.product_category, "
    "c.quantity, c.price_per_unit, c.total_amount, c.age_group, c.month, c.year) IS DISTINCT FROM "
    "(s.sale_date, s.customer_id, s.gender, s.age, s.product_category, s.quantity, s.price_per_unit, s.total_amount, "
    "s.age_group, s.month, s.year)) AS differs FROM clean c JOIN sales_clean s USING (transaction_id) GROUP BY 1) "
    "SELECT p.transaction_id, CAST(p.clean_rows AS BIGINT) AS clean_rows, CAST(p.versions AS BIGINT) AS versions, "
    "d.transaction_id IS NOT NULL AS stored, coalesce(d.differs, false) AS differs_from_stored, "
    "CASE WHEN d.transaction_id IS NULL THEN p.first_seq END AS kept_arrival_seq "
    "FROM per_id p LEFT JOIN diff d USING (transaction_id) WHERE p.versions >= 2 OR d.transaction_id IS NOT NULL"
)

DAILY_REVENUE = "SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS revenue FROM sales_clean GROUP BY 1"

QUANTITY_BY_CATEGORY = "SELECT product_category, sum(quantity) AS total_quantity FROM sales_clean GROUP BY 1"

REVENUE_BY_GENDER = "SELECT gender, sum(total_amount) AS revenue FROM sales_clean GROUP BY 1"

REVENUE_BY_CATEGORY = "SELECT product_category, sum(total_amount) AS revenue FROM sales_clean GROUP BY 1"

TOP_CATEGORIES_BY_UNITS = (
    "SELECT product_category AS category, sum(quantity) AS total_quantity, "
    "CAST(row_number() OVER (ORDER BY sum(quantity) DESC, product_category) AS INTEGER) AS rank "
    "FROM sales_clean GROUP BY 1 ORDER BY rank LIMIT 5"
)

GENDER_REVENUE_RANKED = (
    "SELECT gender, round(sum(total_amount), 2) AS total_revenue, "
    "CAST(row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC, gender) AS INTEGER) AS rank "
    "FROM sales_clean GROUP BY 1"
)

LATEST_DAILY_REVENUE = (
    "SELECT summary_date, round(value, 2) AS daily_revenue, "
    "CAST(row_number() OVER (ORDER BY summary_date DESC) AS INTEGER) AS rank "
    "FROM sales_summary WHERE metric = 'daily_total_revenue' ORDER BY summary_date DESC LIMIT 5"
)

TOP_CUSTOMERS_BY_REVENUE = (
    "SELECT CAST(row_number() OVER (ORDER BY sum(total_amount) DESC, customer_id) AS INTEGER) AS rank, customer_id, "
    "sum(total_amount) AS revenue, CAST(count(*) AS BIGINT) AS transactions FROM sales_clean GROUP BY customer_id "
    "ORDER BY rank LIMIT 10"
)

REVENUE_RECONCILIATION = (
    "WITH t AS (SELECT (SELECT sum(r) FROM (SELECT sum(total_amount) AS r FROM sales_clean GROUP BY CAST(sale_date AS DATE))) AS daily_total, "
    "(SELECT sum(r) FROM (SELECT sum(total_amount) AS r FROM sales_clean GROUP BY gender)) AS gender_total, "
    "(SELECT sum(r) FROM (SELECT sum(total_amount) AS r FROM sales_clean GROUP BY product_category)) AS category_total, "
    "(SELECT sum(total_amount) FROM sales_clean) AS fact_total) "
    "SELECT coalesce(daily_total, 0) AS daily_total, coalesce(gender_total, 0) AS gender_total, "
    "coalesce(category_total, 0) AS category_total, coalesce(fact_total, 0) AS fact_total, "
    "greatest(abs(daily_total - gender_total), abs(daily_total - category_total), abs(daily_total - fact_total), "
    "abs(gender_total - category_total), abs(gender_total - fact_total), abs(category_total - fact_total)) "
    "<= 1e-9 * abs(fact_total) + 0.01 AS agree FROM t"
)

AGE_BAND_ASSIGNMENT = f"SELECT age, {_band('age')} AS band FROM (SELECT DISTINCT age FROM sales_clean)"

STORED_FACTS_AUDIT = (
    "WITH f AS (SELECT *, quantity * price_per_unit AS qp FROM sales_clean), p AS ("
    "SELECT transaction_id, 'null_field' AS problem FROM f WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _FACT_COLUMNS.split(", "))
    + f" UNION ALL SELECT transaction_id, 'out_of_range' FROM f WHERE NOT ({_RULES}) "
    "UNION ALL SELECT transaction_id, 'total' FROM f WHERE abs(total_amount - qp) > 1e-9 * greatest(abs(qp), abs(total_amount)) "
    f"UNION ALL SELECT transaction_id, 'age_group' FROM f WHERE age_group <> {_band('age')} "
    "UNION ALL SELECT transaction_id, 'calendar' FROM f WHERE month <> month(sale_date) OR year <> year(sale_date) "
    f"UNION ALL SELECT transaction_id, 'label' FROM f WHERE gender <> {_title('gender')} "
    f"OR product_category <> {_title('product_category')}) SELECT * FROM p"
)

_SLICE = "sales_clean"

SLICE_FACTS = (
    "SELECT transaction_id, sale_date, total_amount FROM sales_clean WHERE product_category = 'Electronics' "
    "AND gender = 'Female' AND month BETWEEN 3 AND 8"
)

SLICE_KPIS = (
    "WITH c AS (SELECT product_category, sum(total_amount) AS r FROM sales_clean GROUP BY 1), "
    "top AS (SELECT product_category FROM c ORDER BY r DESC, product_category LIMIT 1) "
    "SELECT coalesce(sum(total_amount), 0) AS total_revenue, CAST(count(*) AS BIGINT) AS transactions, "
    "CASE WHEN count(*) > 0 THEN sum(total_amount) / count(*) ELSE 0 END AS avg_order_value, "
    "CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, "
    "coalesce((SELECT product_category FROM top), 'N/A') AS top_category FROM sales_clean"
)

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

MONTHLY_REVENUE = (
    f"SELECT year, month, {_MONTHS}[month] AS month_name, sum(total_amount) AS revenue FROM sales_clean GROUP BY year, month"
)

MONTHLY_REVENUE_GRID = (
    "SELECT year, "
    + ", ".join(
        f"sum(total_amount) FILTER (WHERE month = {i + 1}) AS {m.lower()}"
        for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])
    )
    + " FROM sales_clean GROUP BY year"
)

REVENUE_BY_AGE_GROUP = (
    "SELECT age_group, sum(total_amount) AS revenue, CAST(CASE age_group WHEN '<18' THEN 1 WHEN '18-25' THEN 2 "
    "WHEN '26-35' THEN 3 WHEN '36-45' THEN 4 WHEN '46-60' THEN 5 WHEN '60+' THEN 6 END AS INTEGER) AS band_order "
    "FROM sales_clean GROUP BY age_group"
)

UNITS_BY_MONTH_CATEGORY = (
    f"SELECT month, {_MONTHS}[month] AS month_name, product_category, sum(quantity) AS units FROM sales_clean "
    "GROUP BY month, product_category"
)

REVENUE_BY_CATEGORY_GENDER = (
    "SELECT product_category, gender, sum(total_amount) AS revenue FROM sales_clean GROUP BY product_category, gender"
)


def _histogram(value: str, group: str, bins: int, count_name: str) -> str:
    return (
        f"WITH b AS (SELECT min({value}) AS lo, max({value}) AS hi FROM sales_clean), "
        f"x AS (SELECT {group}, CASE WHEN b.hi = b.lo THEN 1 ELSE CAST(least(floor(({value} - b.lo) / ((b.hi - b.lo) / {bins})) + 1, {bins}) AS INTEGER) END AS bin, "
        f"b.lo, (b.hi - b.lo) / {bins} AS w FROM sales_clean, b) "
        f"SELECT {group}, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, CAST(count(*) AS BIGINT) AS {count_name} "
        f"FROM x GROUP BY {group}, bin, lo, w"
    )


ORDER_VALUE_HISTOGRAM = _histogram("total_amount", "product_category", 30, "orders")
AGE_HISTOGRAM = _histogram("age", "gender", 25, "transactions")

REVENUE_SHARE = (
    "WITH d AS (SELECT 'product_category' AS dimension, product_category AS label, sum(total_amount) AS revenue "
    "FROM sales_clean GROUP BY 2 UNION ALL SELECT 'gender', gender, sum(total_amount) FROM sales_clean GROUP BY 2 "
    "UNION ALL SELECT 'age_group', age_group, sum(total_amount) FROM sales_clean GROUP BY 2) "
    "SELECT dimension, label, revenue, CASE WHEN sum(revenue) OVER (PARTITION BY dimension) <> 0 "
    "THEN 100.0 * revenue / sum(revenue) OVER (PARTITION BY dimension) END AS share_pct FROM d"
)

FILTER_OPTIONS = (
    "WITH v AS (SELECT DISTINCT 'product_category' AS field, product_category AS value FROM sales_clean "
    "UNION SELECT DISTINCT 'gender', gender FROM sales_clean) "
    "SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position FROM v"
)

REVENUE_MOVING_AVERAGE = (
    "WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS revenue FROM sales_clean GROUP BY 1) "
    "SELECT sale_day, revenue, avg(revenue) OVER (ORDER BY sale_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7 FROM d"
)

SLICE_DAILY_TREND = (
    "WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS revenue FROM sales_clean "
    "WHERE product_category = 'Electronics' GROUP BY 1) "
    "SELECT sale_day, revenue, avg(revenue) OVER (ORDER BY sale_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7 FROM d"
)

MONTH_OVER_MONTH_REVENUE_GROWTH = (
    "WITH m AS (SELECT year, month, sum(total_amount) AS revenue FROM sales_clean GROUP BY year, month) "
    "SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue, "
    "CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / b.revenue END AS growth_pct "
    "FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1"
)

RUN_COUNT = "SELECT CAST(count(*) AS BIGINT) AS runs FROM quality_report_log"

_COUNTER_NAMES = (
    "total_rows_input, duplicate_rows_dropped, rows_dropped_null_required, rows_dropped_type_conversion, "
    "rows_dropped_business_rules, rows_output_clean, total_rows_dropped"
)

LATEST_RUN = (
    f"WITH l AS (SELECT * FROM quality_report_log ORDER BY log_line DESC LIMIT 1) "
    f"SELECT log_line, {_COUNTER_NAMES}, run_timestamp FROM l UNION ALL "
    "SELECT NULL, 0, 0, 0, 0, 0, 0, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM l)"
)

RECENT_RUNS = (
    "WITH l AS (SELECT * FROM quality_report_log ORDER BY log_line DESC LIMIT 4) "
    f"SELECT CAST(row_number() OVER (ORDER BY log_line) AS INTEGER) AS position, log_line, {_COUNTER_NAMES}, "
    "run_timestamp, CASE WHEN total_rows_dropped = 0 THEN 'Clean' ELSE 'Issues' END AS status FROM l"
)

RUN_HISTORY = (
    "SELECT row_number() OVER (ORDER BY log_line) AS run, total_rows_input, rows_output_clean, run_timestamp "
    "FROM quality_report_log"
)

ISSUE_BREAKDOWN = (
    "WITH l AS (SELECT * FROM quality_report_log ORDER BY log_line DESC LIMIT 1) "
    "SELECT * FROM (SELECT 'Duplicates' AS issue, duplicate_rows_dropped AS dropped FROM l "
    "UNION ALL SELECT 'Nulls', rows_dropped_null_required FROM l "
    "UNION ALL SELECT 'Type Errors', rows_dropped_type_conversion FROM l "
    "UNION ALL SELECT 'Business Rules', rows_dropped_business_rules FROM l) WHERE dropped > 0"
)

QUALITY_DAILY_TREND = (
    "SELECT CAST(run_timestamp AS DATE) AS run_day, CAST(count(*) AS BIGINT) AS runs, "
    "CAST(sum(total_rows_input) AS BIGINT) AS rows_input, CAST(sum(total_rows_dropped) AS BIGINT) AS rows_dropped, "
    "CAST(count(*) FILTER (WHERE total_rows_dropped = 0) AS BIGINT) AS clean_runs, "
    "CASE WHEN sum(total_rows_input) <> 0 THEN sum(total_rows_dropped) / sum(total_rows_input) END AS drop_rate "
    "FROM quality_report_log GROUP BY 1"
)

REVENUE_ANOMALY_DAYS = (
    "WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS revenue FROM sales_clean GROUP BY 1), "
    "w AS (SELECT sale_day, revenue, count(*) OVER p AS n, avg(revenue) OVER p AS prior_mean, "
    "stddev_samp(revenue) OVER p AS prior_sd FROM d WINDOW p AS (ORDER BY sale_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) "
    "SELECT sale_day, revenue, prior_mean, prior_sd, (revenue - prior_mean) / prior_sd AS z FROM w "
    "WHERE n = 7 AND prior_sd > 0 AND abs(revenue - prior_mean) > 3 * prior_sd"
)

DAILY_REVENUE_TREND_FIT = (
    "WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS y FROM sales_clean GROUP BY 1), "
    "p AS (SELECT CAST(sale_day - min(sale_day) OVER () AS DOUBLE) AS x, y FROM d), "
    "m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy FROM p) "
    "SELECT CASE WHEN vx > 0 THEN cxy / vx ELSE 0 END AS slope, "
    "my - (CASE WHEN vx > 0 THEN cxy / vx ELSE 0 END) * mx AS intercept, "
    "CASE WHEN vy > 0 THEN CASE WHEN vx > 0 THEN cxy * cxy / (vx * vy) ELSE 0 END END AS r2, CAST(n AS BIGINT) AS points FROM m"
)

REFERENCE_SQL: dict[str, str] = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
}
