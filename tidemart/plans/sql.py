"""DuckDB statements that state what the read-only queries return.

Each constant is a complete statement over the input tables registered as
views under their own names.  They restate the rules independently of the
Spark code (window functions instead of struct maxima, JSON functions instead
of VARIANT) and serve as oracles in the tests.
"""

import re as _re

# Typed file lines: the fixed source schema applied to the raw text.
FILE_LINES_CTE = r"""
file_lines AS (
  SELECT
    CASE WHEN transaction_id <> '' THEN transaction_id END AS transaction_id,
    CASE WHEN event_date <> '' THEN event_date END AS event_date,
    CASE WHEN store_id <> '' THEN store_id END AS store_id,
    CASE WHEN region <> '' THEN region END AS region,
    CASE WHEN customer_id <> '' THEN customer_id END AS customer_id,
    CASE WHEN product_id <> '' THEN product_id END AS product_id,
    CASE WHEN product_name <> '' THEN product_name END AS product_name,
    CASE WHEN category <> '' THEN category END AS category,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN unit_price = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(discount_pct, '-?[0-9]+') THEN TRY_CAST(discount_pct AS INTEGER) END AS discount_pct,
    CASE WHEN discount_amount = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount_amount AS DOUBLE) END AS discount_amount,
    CASE WHEN total_amount = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DOUBLE) END AS total_amount,
    CASE WHEN payment_method <> '' THEN payment_method END AS payment_method,
    file_name, landed_at
  FROM txn_file_rows
)
"""

# Submissions: JSON fields by type, the record contract, and the accepted (staged) records.
SUBMISSIONS_CTE = r"""
subs AS (
  SELECT record_id, submitted_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM txn_submissions
), sub_fields AS (
  SELECT record_id, submitted_at, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN j->>'$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(j, '$.event_date') = 'VARCHAR'
          AND regexp_full_match(j->>'$.event_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND TRY_CAST(j->>'$.event_date' AS DATE) IS NOT NULL THEN j->>'$.event_date' END AS event_date,
    CASE WHEN json_type(j, '$.store_id') = 'VARCHAR' THEN j->>'$.store_id' END AS store_id,
    CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN j->>'$.region' END AS region,
    CASE WHEN json_type(j, '$.customer_id') = 'VARCHAR' THEN j->>'$.customer_id' END AS customer_id,
    CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN j->>'$.product_id' END AS product_id,
    CASE WHEN json_type(j, '$.product_name') = 'VARCHAR' THEN j->>'$.product_name' END AS product_name,
    CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j->>'$.category' END AS category,
    CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j, '$.quantity') = 'VARCHAR' AND regexp_full_match(j->>'$.quantity', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(j->>'$.quantity' AS DOUBLE) END AS q_num,
    CASE WHEN json_type(j, '$.discount_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j, '$.discount_pct') = 'VARCHAR' AND regexp_full_match(j->>'$.discount_pct', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(j->>'$.discount_pct' AS DOUBLE) END AS d_num,
    CASE WHEN json_type(j, '$.unit_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j, '$.unit_price') = 'VARCHAR' AND regexp_full_match(j->>'$.unit_price', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(j->>'$.unit_price' AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(j, '$.discount_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j, '$.discount_amount') = 'VARCHAR' AND regexp_full_match(j->>'$.discount_amount', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(j->>'$.discount_amount' AS DOUBLE) END AS discount_amount,
    CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j, '$.total_amount') = 'VARCHAR' AND regexp_full_match(j->>'$.total_amount', '-?[0-9]+(\.[0-9]+)?'))
         THEN TRY_CAST(j->>'$.total_amount' AS DOUBLE) END AS total_amount,
    CASE WHEN json_type(j, '$.payment_method') = 'VARCHAR' THEN j->>'$.payment_method' END AS payment_method
  FROM subs
), sub_typed AS (
  SELECT record_id, submitted_at, is_object, transaction_id, event_date, store_id, region, customer_id,
         product_id, product_name, category,
         CASE WHEN q_num = floor(q_num) AND q_num BETWEEN -2147483648 AND 2147483647 THEN CAST(q_num AS INTEGER) END AS quantity,
         unit_price,
         CASE WHEN d_num = floor(d_num) AND d_num BETWEEN -2147483648 AND 2147483647 THEN CAST(d_num AS INTEGER) END AS discount_pct,
         discount_amount, total_amount, payment_method
  FROM sub_fields
), staged AS (
  SELECT * FROM sub_typed
  WHERE is_object AND transaction_id IS NOT NULL AND event_date IS NOT NULL AND store_id IS NOT NULL
    AND region IN ('North', 'South', 'East', 'West', 'Central') AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND quantity > 0 AND unit_price IS NOT NULL AND discount_pct BETWEEN 0 AND 100
    AND discount_amount IS NOT NULL AND total_amount IS NOT NULL AND payment_method IS NOT NULL
)
"""

# Silver: the latest version per transaction id over file lines and staged records.
SILVER_CTE = r"""
versions AS (
  SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method,
         landed_at AS arrived_at, 0 AS staged_first, file_name AS source_file
  FROM file_lines
  UNION ALL
  SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method,
         submitted_at, 1, NULL
  FROM staged
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY arrived_at DESC, staged_first DESC,
      transaction_id DESC NULLS LAST, event_date DESC NULLS LAST, store_id DESC NULLS LAST,
      region DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
      product_name DESC NULLS LAST, category DESC NULLS LAST,
      CAST(quantity AS VARCHAR) DESC NULLS LAST, CAST(unit_price AS VARCHAR) DESC NULLS LAST,
      CAST(discount_pct AS VARCHAR) DESC NULLS LAST, CAST(discount_amount AS VARCHAR) DESC NULLS LAST,
      CAST(total_amount AS VARCHAR) DESC NULLS LAST, payment_method DESC NULLS LAST) AS rn
  FROM versions
), silver AS (
  SELECT transaction_id,
         CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END AS event_date,
         store_id, region, customer_id, product_id, product_name, category, quantity, unit_price,
         discount_pct, discount_amount, total_amount, payment_method,
         NOT (customer_id IS NULL OR trim(customer_id, ' ') = ''
              OR total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) OR total_amount <= 0) AS _is_valid,
         source_file AS _source_file
  FROM ranked WHERE rn = 1
)
"""

SILVER_SALES_CTE = "WITH " + FILE_LINES_CTE + ",\n" + SUBMISSIONS_CTE + ",\n" + SILVER_CTE


_CENTS = "TRY_CAST(round({x} * 100) AS BIGINT)"
_VALID_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"
_RAW_ORDER = ", ".join(
    f"{f} DESC NULLS LAST"
    for f in ("transaction_id", "event_date", "store_id", "region", "customer_id", "product_id", "product_name",
              "category", "quantity", "unit_price", "discount_pct", "discount_amount", "total_amount", "payment_method")
)

REGION_MART_CTE = r"""
region_mart AS (
  SELECT event_date, region,
         sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
         CAST(count(*) AS INTEGER) AS total_transactions,
         CAST(sum(quantity) AS INTEGER) AS total_units,
         avg(discount_pct) AS avg_discount_pct
  FROM silver WHERE _is_valid
  GROUP BY event_date, region
)"""

CATEGORY_MART_CTE = r"""
category_mart AS (
  SELECT event_date, category,
         sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
         CAST(count(*) AS INTEGER) AS total_transactions,
         CAST(sum(quantity) AS INTEGER) AS total_units,
         avg(unit_price) AS avg_unit_price
  FROM silver WHERE _is_valid
  GROUP BY event_date, category
)"""

ENRICHED_CTE = r"""
enriched AS (
  SELECT s.*, p.supplier, p.cost_price, p.is_active
  FROM silver s
  LEFT JOIN (SELECT * FROM product_snapshots WHERE snapshot_date = DATE '2024-10-01') p
    ON s.product_id = p.product_id
)"""

MARGIN_MART_CTE = r"""
margin_mart AS (
  SELECT event_date, category, total_revenue, total_cost,
         total_revenue - total_cost AS gross_margin,
         CASE WHEN total_revenue <> 0 THEN (total_revenue - total_cost) / total_revenue * 100 END AS margin_pct
  FROM (
    SELECT event_date, category,
           sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
           sum(cost_price * quantity) AS total_cost
    FROM enriched WHERE _is_valid AND is_active
    GROUP BY event_date, category)
)"""

DAILY_SALES_BY_REGION_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + "\nSELECT * FROM region_mart"

DAILY_SALES_BY_CATEGORY_SQL = SILVER_SALES_CTE + "," + CATEGORY_MART_CTE + "\nSELECT * FROM category_mart"

DAILY_MARGIN_BY_CATEGORY_SQL = SILVER_SALES_CTE + "," + ENRICHED_CTE + "," + MARGIN_MART_CTE + "\nSELECT * FROM margin_mart"

VALID_ACTIVE_SALES_SQL = SILVER_SALES_CTE + "," + ENRICHED_CTE + r"""
SELECT transaction_id, event_date, category, quantity, total_amount, supplier, cost_price
FROM enriched WHERE _is_valid AND is_active
"""

PARSE_SALES_CSV_SQL = "WITH " + FILE_LINES_CTE + "\nSELECT * FROM file_lines"

PARSE_EVENT_DATES_SQL = (
    "SELECT transaction_id, event_date AS event_text, "
    + _VALID_DATE.format(x="event_date")
    + " AS event_date FROM txn_file_rows"
)

FLAG_SALES_VALIDITY_SQL = "WITH " + FILE_LINES_CTE + r"""
SELECT transaction_id, file_name, landed_at, customer_id, total_amount,
       (customer_id IS NULL OR trim(customer_id, ' ') = '') AS bad_customer,
       (total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) OR total_amount <= 0) AS bad_amount,
       NOT ((customer_id IS NULL OR trim(customer_id, ' ') = '')
            OR (total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) OR total_amount <= 0)) AS _is_valid
FROM file_lines
"""

PARSE_SUBMITTED_JSON_SQL = "WITH " + SUBMISSIONS_CTE + r"""
SELECT record_id, is_object, transaction_id, event_date, store_id, region, customer_id, product_id,
       product_name, category, quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method
FROM sub_typed
"""

VALIDATE_SUBMITTED_RECORDS_SQL = "WITH " + SUBMISSIONS_CTE + r"""
, judged AS (
  SELECT record_id, transaction_id,
    CASE WHEN NOT is_object THEN ['payload'] ELSE list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN event_date IS NULL THEN 'event_date' END,
      CASE WHEN store_id IS NULL THEN 'store_id' END,
      CASE WHEN region IS NULL OR region NOT IN ('North', 'South', 'East', 'West', 'Central') THEN 'region' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN product_id IS NULL THEN 'product_id' END,
      CASE WHEN product_name IS NULL THEN 'product_name' END,
      CASE WHEN category IS NULL THEN 'category' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
      CASE WHEN unit_price IS NULL THEN 'unit_price' END,
      CASE WHEN discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100 THEN 'discount_pct' END,
      CASE WHEN discount_amount IS NULL THEN 'discount_amount' END,
      CASE WHEN total_amount IS NULL THEN 'total_amount' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method' END], lambda x: x IS NOT NULL) END AS reasons
  FROM sub_typed)
SELECT record_id, transaction_id, len(reasons) = 0 AS accepted, reasons FROM judged
"""

DEDUP_LATEST_VERSION_SQL = (
    "WITH latest_raw AS (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY CASE WHEN transaction_id <> '' THEN transaction_id END "
    "ORDER BY landed_at DESC, " + _RAW_ORDER + ") AS rn FROM txn_file_rows) WHERE rn = 1), "
    + FILE_LINES_CTE.replace("FROM txn_file_rows", "FROM latest_raw")
    + "\nSELECT * FROM file_lines"
)

DEDUP_LATEST_ALL_TIES_SQL = "WITH " + FILE_LINES_CTE + r"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY transaction_id) AS latest FROM file_lines)
WHERE landed_at = latest
"""

AMOUNT_CONSISTENCY_CHECK_SQL = "WITH " + FILE_LINES_CTE + r"""
, c AS (
  SELECT *, TRY_CAST(round(unit_price * 100) AS BIGINT) * quantity - TRY_CAST(round(discount_amount * 100) AS BIGINT) AS exp_c,
         abs(TRY_CAST(round(total_amount * 100) AS BIGINT)) AS tot_c
  FROM file_lines
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amount IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(unit_price) AND NOT isnan(discount_amount) AND NOT isnan(total_amount))
SELECT transaction_id, file_name, quantity, unit_price, discount_amount, total_amount,
       exp_c / 100.0 AS expected, (tot_c - exp_c) / 100.0 AS difference
FROM c WHERE abs(tot_c - exp_c) > 1
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH d AS (
  SELECT CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END AS ed,
         CAST(timezone('UTC', landed_at) AS DATE) AS ld
  FROM txn_file_rows
), l AS (SELECT ed, date_diff('day', ed, ld) AS lag FROM d WHERE ed IS NOT NULL)
SELECT CAST(date_trunc('month', ed) AS DATE) AS event_month,
       CASE WHEN lag <= 0 THEN 'same_day' WHEN lag <= 1 THEN '1_day' WHEN lag <= 3 THEN '2_3_days'
            WHEN lag <= 7 THEN '4_7_days' WHEN lag <= 30 THEN '8_30_days' ELSE 'over_30_days' END AS bucket,
       count(*) AS lines, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY ALL
"""

REVENUE_BY_REGION_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + r"""
SELECT region, sum(TRY_CAST(round(total_revenue * 100) AS BIGINT)) / 100.0 AS revenue
FROM region_mart GROUP BY region ORDER BY revenue DESC, region ASC NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = SILVER_SALES_CTE + "," + CATEGORY_MART_CTE + r"""
SELECT category, sum(TRY_CAST(round(total_revenue * 100) AS BIGINT)) / 100.0 AS revenue, avg(avg_unit_price) AS avg_price
FROM category_mart GROUP BY category ORDER BY revenue DESC, category ASC NULLS LAST
"""

FIRST_REGION_MART_ROWS_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + r"""
SELECT * FROM region_mart ORDER BY event_date ASC NULLS LAST, region ASC NULLS LAST LIMIT 10
"""

REGION_MART_DATE_RANGE_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + r"""
SELECT * FROM region_mart WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

CATEGORY_MART_DATE_RANGE_SQL = SILVER_SALES_CTE + "," + CATEGORY_MART_CTE + r"""
SELECT * FROM category_mart WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

MARGIN_MART_DATE_RANGE_SQL = SILVER_SALES_CTE + "," + ENRICHED_CTE + "," + MARGIN_MART_CTE + r"""
SELECT * FROM margin_mart WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

REVENUE_BY_REGION_BETWEEN_DATES_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + r"""
SELECT region, sum(TRY_CAST(round(total_revenue * 100) AS BIGINT)) / 100.0 AS revenue,
       CAST(sum(total_transactions) AS BIGINT) AS transactions, count(*) AS days
FROM region_mart WHERE event_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
GROUP BY region ORDER BY revenue DESC, region ASC NULLS LAST
"""

TOP_PRODUCTS_BY_REVENUE_SQL = SILVER_SALES_CTE + r"""
, per AS (
  SELECT category, product_id, sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) AS c,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM silver WHERE _is_valid GROUP BY category, product_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC, product_id ASC NULLS LAST) AS rn FROM per)
SELECT category, CAST(rn AS INTEGER) AS rank, product_id, c / 100.0 AS revenue, units FROM r WHERE rn <= 10
"""

MART_RECONCILIATION_SQL = SILVER_SALES_CTE + "," + REGION_MART_CTE + "," + CATEGORY_MART_CTE + r"""
, r AS (SELECT event_date, sum(TRY_CAST(round(total_revenue * 100) AS BIGINT)) AS rc,
               CAST(sum(total_transactions) AS BIGINT) AS rt, CAST(coalesce(sum(total_units), 0) AS BIGINT) AS ru
        FROM region_mart GROUP BY event_date)
, c AS (SELECT event_date, sum(TRY_CAST(round(total_revenue * 100) AS BIGINT)) AS cc,
               CAST(sum(total_transactions) AS BIGINT) AS ct, CAST(coalesce(sum(total_units), 0) AS BIGINT) AS cu
        FROM category_mart GROUP BY event_date)
SELECT coalesce(r.event_date, c.event_date) AS event_date, rc / 100.0 AS region_revenue, cc / 100.0 AS category_revenue,
       rt AS region_transactions, ct AS category_transactions, ru AS region_units, cu AS category_units,
       (rc IS NOT DISTINCT FROM cc) AND (rt IS NOT DISTINCT FROM ct) AND (ru IS NOT DISTINCT FROM cu) AS agrees
FROM r FULL OUTER JOIN c ON r.event_date IS NOT DISTINCT FROM c.event_date
"""

UNKNOWN_PRODUCT_SALES_SQL = SILVER_SALES_CTE + r"""
SELECT product_id, count(*) AS sales, count(*) FILTER (WHERE _is_valid) AS valid_sales,
       sum(CASE WHEN _is_valid THEN TRY_CAST(round(total_amount * 100) AS BIGINT) END) / 100.0 AS revenue
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM product_snapshots p WHERE p.product_id = s.product_id)
GROUP BY product_id
"""

PRODUCT_KEY_UNIQUENESS_CHECK_SQL = r"""
WITH g AS (
  SELECT snapshot_date, product_id, count(*) AS rows, list_sort(list_distinct(list(cost_price))) AS costs
  FROM product_snapshots GROUP BY snapshot_date, product_id HAVING count(*) > 1
), d AS (
  SELECT snapshot_date, product_id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM product_snapshots) GROUP BY snapshot_date, product_id
)
SELECT g.snapshot_date, g.product_id, g.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting, g.costs
FROM g JOIN d ON g.snapshot_date = d.snapshot_date AND g.product_id = d.product_id
"""

LOAD_QUALITY_REPORT_SQL = "WITH " + FILE_LINES_CTE + r"""
, known AS (SELECT DISTINCT product_id FROM product_snapshots)
, raw_flags AS (
  SELECT r.file_name, r.landed_at,
    (coalesce(r.event_date, '') <> '' AND NOT (regexp_full_match(r.event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(r.event_date AS DATE) IS NOT NULL)) AS bad_date,
    ((coalesce(r.quantity, '') <> '' AND NOT (regexp_full_match(r.quantity, '-?[0-9]+') AND TRY_CAST(r.quantity AS INTEGER) IS NOT NULL))
     OR (coalesce(r.discount_pct, '') <> '' AND NOT (regexp_full_match(r.discount_pct, '-?[0-9]+') AND TRY_CAST(r.discount_pct AS INTEGER) IS NOT NULL))
     OR (coalesce(r.unit_price, '') NOT IN ('', 'NaN') AND NOT regexp_full_match(r.unit_price, '-?[0-9]+(\.[0-9]+)?'))
     OR (coalesce(r.discount_amount, '') NOT IN ('', 'NaN') AND NOT regexp_full_match(r.discount_amount, '-?[0-9]+(\.[0-9]+)?'))
     OR (coalesce(r.total_amount, '') NOT IN ('', 'NaN') AND NOT regexp_full_match(r.total_amount, '-?[0-9]+(\.[0-9]+)?'))) AS bad_number,
    (r.customer_id IS NULL OR trim(r.customer_id, ' ') = '') AS blank_customer,
    r.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.product_id = r.product_id) AS unknown_product,
    CASE WHEN r.total_amount = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(r.total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r.total_amount AS DOUBLE) END AS amt
  FROM txn_file_rows r
), per_file AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
         count(*) FILTER (WHERE bad_date) AS bad_date, count(*) FILTER (WHERE bad_number) AS bad_number,
         count(*) FILTER (WHERE blank_customer) AS blank_customer,
         count(*) FILTER (WHERE amt IS NULL OR isnan(amt) OR isinf(amt) OR amt <= 0) AS bad_amount,
         count(*) FILTER (WHERE unknown_product) AS unknown_product
  FROM raw_flags GROUP BY file_name
), distinct_lines AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM txn_file_rows) GROUP BY file_name)
SELECT p.file_name, p.landed_at, p.lines, p.lines - d.n AS repeated_lines, p.bad_date, p.bad_number,
       p.blank_customer, p.bad_amount, p.unknown_product
FROM per_file p JOIN distinct_lines d ON p.file_name = d.file_name
"""

DUPLICATE_VERSION_REPORT_SQL = r"""
WITH v AS (SELECT DISTINCT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category,
                  quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method
           FROM txn_file_rows WHERE transaction_id IS NOT NULL)
, per AS (
  SELECT transaction_id, count(*) AS lines, count(DISTINCT file_name) AS files,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed,
         count(DISTINCT CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END) > 1 AS date_moved
  FROM txn_file_rows WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
, nv AS (SELECT transaction_id, count(*) AS versions FROM v GROUP BY transaction_id)
, at_last AS (
  SELECT t.transaction_id, count(*) AS n FROM (
    SELECT DISTINCT r.transaction_id, r.event_date, r.store_id, r.region, r.customer_id, r.product_id, r.product_name,
           r.category, r.quantity, r.unit_price, r.discount_pct, r.discount_amount, r.total_amount, r.payment_method
    FROM txn_file_rows r JOIN per p ON r.transaction_id = p.transaction_id AND r.landed_at = p.last_landed) t
  GROUP BY t.transaction_id)
SELECT p.transaction_id, p.lines, nv.versions, p.files, p.first_landed, p.last_landed, a.n > 1 AS tied_latest, p.date_moved
FROM per p JOIN nv ON p.transaction_id = nv.transaction_id JOIN at_last a ON p.transaction_id = a.transaction_id
"""

UPSERT_BY_KEY_SQL = (
    "WITH before_raw AS (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY CASE WHEN transaction_id <> '' THEN transaction_id END "
    "ORDER BY landed_at DESC, " + _RAW_ORDER + ") AS rn FROM txn_file_rows WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1), "
    "after_raw AS (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY CASE WHEN transaction_id <> '' THEN transaction_id END "
    "ORDER BY landed_at DESC, " + _RAW_ORDER + ") AS rn FROM txn_file_rows WHERE landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1), "
    + FILE_LINES_CTE.replace("file_lines AS", "tgt AS").replace("FROM txn_file_rows", "FROM before_raw") + ", "
    + FILE_LINES_CTE.replace("file_lines AS", "src AS").replace("FROM txn_file_rows", "FROM after_raw")
    + "\nSELECT * FROM tgt WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.transaction_id IS NOT DISTINCT FROM tgt.transaction_id)"
    + "\nUNION ALL SELECT * FROM src"
)

SILVER_SALES_UPSERT_SQL = SILVER_SALES_CTE + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method, _is_valid, _source_file,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS _ingested_at, DATE '2025-04-01' AS ingestion_date,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS _updated_at
FROM silver
"""

SILVER_ENRICH_PRODUCTS_SQL = SILVER_SALES_CTE + "," + ENRICHED_CTE + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method, _is_valid,
       supplier, cost_price, is_active
FROM enriched
"""

UNION_CSV_AND_STAGED_SQL = "WITH " + FILE_LINES_CTE + ",\n" + SUBMISSIONS_CTE + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method,
       'file' AS source, file_name AS source_file, landed_at AS arrival
FROM file_lines
UNION ALL
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method,
       'staged', NULL, submitted_at
FROM staged
"""

STAGE_SUBMITTED_RECORDS_SQL = "WITH " + SUBMISSIONS_CTE + r"""
SELECT record_id, 'accepted' AS status, transaction_id, submitted_at AS staged_at FROM staged
"""

BRONZE_PRODUCTS_REFRESH_SQL = r"""
SELECT product_id, product_name, category, supplier, cost_price, launch_date, is_active,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS _ingested_at
FROM product_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
"""

QUARANTINE_INVALID_SALES_SQL = "WITH " + FILE_LINES_CTE.replace(
    "    file_name, landed_at\n  FROM txn_file_rows",
    "    file_name, landed_at, transaction_id AS raw_id, event_date AS raw_date, customer_id AS raw_customer,\n"
    "    quantity AS raw_quantity, unit_price AS raw_price, discount_pct AS raw_pct,\n"
    "    discount_amount AS raw_discount, total_amount AS raw_total\n  FROM txn_file_rows",
) + r"""
, r AS (
  SELECT raw_id AS transaction_id, file_name, landed_at, raw_date AS event_date, raw_customer AS customer_id,
         raw_quantity AS quantity, raw_total AS total_amount,
         list_filter([
           CASE WHEN coalesce(raw_date, '') <> '' AND NOT (regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND TRY_CAST(raw_date AS DATE) IS NOT NULL) THEN 'event_date' END,
           CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'customer_id' END,
           CASE WHEN coalesce(raw_quantity, '') <> '' AND quantity IS NULL THEN 'quantity' END,
           CASE WHEN coalesce(raw_price, '') <> '' AND unit_price IS NULL THEN 'unit_price' END,
           CASE WHEN coalesce(raw_pct, '') <> '' AND discount_pct IS NULL THEN 'discount_pct' END,
           CASE WHEN coalesce(raw_discount, '') <> '' AND discount_amount IS NULL THEN 'discount_amount' END,
           CASE WHEN (coalesce(raw_total, '') <> '' AND total_amount IS NULL)
                  OR total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) OR total_amount <= 0
                THEN 'total_amount' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM file_lines)
SELECT * FROM r WHERE len(reasons) > 0
"""


_CTE_NAMES = ("file_lines", "subs", "sub_fields", "sub_typed", "staged", "versions", "ranked", "silver")


def _silver_ctes(suffix: str, before: str | None = None, since: str | None = None) -> str:
    """The silver CTE chain with every CTE name suffixed, over data arrived in [since, before)."""
    text = FILE_LINES_CTE + ",\n" + SUBMISSIONS_CTE + ",\n" + SILVER_CTE
    files, subs = [], []
    if before is not None:
        files.append(f"landed_at < TIMESTAMPTZ '{before}'")
        subs.append(f"submitted_at < TIMESTAMPTZ '{before}'")
    if since is not None:
        files.append(f"landed_at >= TIMESTAMPTZ '{since}'")
        subs.append(f"submitted_at >= TIMESTAMPTZ '{since}'")
    if files:
        text = text.replace("FROM txn_file_rows", "FROM txn_file_rows WHERE " + " AND ".join(files))
        text = text.replace("FROM txn_submissions", "FROM txn_submissions WHERE " + " AND ".join(subs))
    for name in _CTE_NAMES:
        text = _re.sub(rf"\b{name} AS \(", f"{name}_{suffix} AS (", text)
        text = _re.sub(rf"FROM {name}\b", f"FROM {name}_{suffix}", text)
    return text


def _mart_cte(kind: str, suffix: str) -> str:
    cte = {"region": REGION_MART_CTE, "category": CATEGORY_MART_CTE}[kind]
    return cte.replace(f"{kind}_mart AS (", f"{kind}_mart_{suffix} AS (").replace("FROM silver ", f"FROM silver_{suffix} ")


_MID_YEAR = "2024-07-01 00:00:00+00"
_Q4 = "2024-10-01 00:00:00+00"
_TWO_STATES = "WITH " + _silver_ctes("all") + ",\n" + _silver_ctes("mid", _MID_YEAR)

GOLD_SALES_MARTS_REPLACE_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
SELECT * FROM region_mart_all
UNION ALL
SELECT * FROM region_mart_mid m
WHERE NOT EXISTS (SELECT 1 FROM region_mart_all a WHERE a.event_date IS NOT DISTINCT FROM m.event_date)
"""

GOLD_SALES_MARTS_UPSERT_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
SELECT * FROM region_mart_all
UNION ALL
SELECT * FROM region_mart_mid m
WHERE NOT EXISTS (SELECT 1 FROM region_mart_all a
                  WHERE a.event_date IS NOT DISTINCT FROM m.event_date AND a.region IS NOT DISTINCT FROM m.region)
"""

STALE_MART_GROUPS_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
SELECT m.event_date, m.region, true AS in_mart, false AS in_truth, m.total_revenue AS mart_revenue,
       CAST(NULL AS DOUBLE) AS true_revenue
FROM region_mart_mid m
WHERE NOT EXISTS (SELECT 1 FROM region_mart_all a
                  WHERE a.event_date IS NOT DISTINCT FROM m.event_date AND a.region IS NOT DISTINCT FROM m.region)
"""

REPLACE_DATE_PARTITIONS_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
, new_rows AS (SELECT * FROM region_mart_all WHERE event_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
SELECT * FROM new_rows
UNION ALL
SELECT * FROM region_mart_mid t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.event_date IS NOT DISTINCT FROM t.event_date)
"""

UPSERT_MART_COMPOSITE_KEY_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
, new_rows AS (SELECT * FROM region_mart_all WHERE event_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
SELECT * FROM new_rows
UNION ALL
SELECT * FROM region_mart_mid t
WHERE NOT EXISTS (SELECT 1 FROM new_rows n
                  WHERE n.event_date IS NOT DISTINCT FROM t.event_date AND n.region IS NOT DISTINCT FROM t.region)
"""

BACKFILL_MART_DATES_SQL = _TWO_STATES + "," + _mart_cte("region", "all") + "," + _mart_cte("region", "mid") + r"""
SELECT * FROM region_mart_all WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
UNION ALL
SELECT * FROM region_mart_mid
WHERE event_date IS NULL OR event_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

_BUSINESS = ("transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, "
             "quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method, _is_valid")

_COLS = [c.strip() for c in _BUSINESS.split(",")]
_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _COLS[1:])
_BOTH = "FROM silver_mid b JOIN silver_q4 a ON b.transaction_id IS NOT DISTINCT FROM a.transaction_id"

CHANGE_FEED_BETWEEN_STATES_SQL = (
    "WITH " + _silver_ctes("mid", _MID_YEAR) + ",\n" + _silver_ctes("q4", _Q4)
    + "\nSELECT " + _BUSINESS + ", 'insert' AS change_type FROM silver_q4 a"
    + " WHERE NOT EXISTS (SELECT 1 FROM silver_mid b WHERE b.transaction_id IS NOT DISTINCT FROM a.transaction_id)"
    + "\nUNION ALL SELECT " + _BUSINESS + ", 'delete' FROM silver_mid b"
    + " WHERE NOT EXISTS (SELECT 1 FROM silver_q4 a WHERE b.transaction_id IS NOT DISTINCT FROM a.transaction_id)"
    + "\nUNION ALL SELECT " + ", ".join(f"b.{c}" for c in _COLS) + ", 'update_preimage' " + _BOTH
    + " WHERE " + _DIFFERS
    + "\nUNION ALL SELECT " + ", ".join(f"a.{c}" for c in _COLS) + ", 'update_postimage' " + _BOTH
    + " WHERE " + _DIFFERS + "\n"
)

INCREMENTAL_LOAD_RUN_SQL = DAILY_SALES_BY_REGION_SQL
STREAM_DAILY_REGION_TOTALS_SQL = DAILY_SALES_BY_REGION_SQL
RESUME_INTERRUPTED_RUN_SQL = SILVER_SALES_CTE + "\nSELECT " + _BUSINESS + " FROM silver"
STREAM_SILVER_UPSERT_SQL = RESUME_INTERRUPTED_RUN_SQL
SILVER_UPSERT_DATE_PARTITIONED_SQL = SILVER_SALES_CTE + "\nSELECT " + _BUSINESS + ", event_date AS partition_date FROM silver"
STREAM_SUBMITTED_RECORDS_SQL = STAGE_SUBMITTED_RECORDS_SQL
STREAM_BRONZE_INGEST_SQL = "WITH " + FILE_LINES_CTE.replace(
    "    file_name, landed_at\n", "    file_name, landed_at, CASE WHEN coupon_code <> '' THEN coupon_code END AS coupon_code\n"
) + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method, coupon_code, file_name AS _source_file
FROM file_lines
"""

STREAM_LATE_CUTOFF_TOTALS_SQL = r"""
WITH base AS (
  SELECT *, CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END AS day
  FROM txn_file_rows
), dated AS (
  SELECT *, landed_at < timezone('UTC', CAST(day + 8 AS TIMESTAMP)) AS on_time FROM base WHERE day IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN transaction_id <> '' THEN transaction_id END
    ORDER BY landed_at DESC, """ + _RAW_ORDER + r""") AS rn
  FROM dated WHERE on_time
), kept AS (
  SELECT day, CASE WHEN region <> '' THEN region END AS region,
         CASE WHEN customer_id <> '' THEN customer_id END AS customer_id,
         CASE WHEN total_amount = 'NaN' THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DOUBLE) END AS amount
  FROM ranked WHERE rn = 1
), totals AS (
  SELECT day, region, sum(TRY_CAST(round(amount * 100) AS BIGINT)) / 100.0 AS total_revenue, count(*) AS total_transactions
  FROM kept
  WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '' OR amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0)
  GROUP BY day, region
), groups AS (
  SELECT day, CASE WHEN region <> '' THEN region END AS region, count(*) FILTER (WHERE NOT on_time) AS late_lines
  FROM dated GROUP BY ALL
)
SELECT g.day AS event_date, g.region, t.total_revenue, CAST(coalesce(t.total_transactions, 0) AS BIGINT) AS total_transactions,
       CAST(g.late_lines AS BIGINT) AS late_lines
FROM groups g LEFT JOIN totals t ON g.day = t.day AND g.region IS NOT DISTINCT FROM t.region
"""

DAILY_SALES_BY_STORE_SQL = SILVER_SALES_CTE + r"""
SELECT event_date, store_id, sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
       CAST(count(*) AS INTEGER) AS total_transactions, CAST(sum(quantity) AS INTEGER) AS total_units
FROM silver WHERE _is_valid GROUP BY event_date, store_id
"""

PAYMENT_MIX_BY_REGION_SQL = SILVER_SALES_CTE + r"""
, per AS (SELECT region, payment_method, count(*) AS transactions,
                 sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) AS c
          FROM silver WHERE _is_valid GROUP BY region, payment_method)
SELECT region, payment_method, transactions, c / 100.0 AS revenue,
       CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY region) AS revenue_share
FROM per
"""

# Product versions: one row per product and snapshot, runs of equal consecutive snapshots.
PRODUCT_HISTORY_CTE = r"""
one_per_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, snapshot_date
      ORDER BY supplier DESC NULLS LAST, cost_price DESC NULLS LAST, product_name DESC NULLS LAST,
               category DESC NULLS LAST, launch_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM product_snapshots)
  WHERE rn = 1
), snapshot_seq AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
  FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
), flagged AS (
  SELECT o.*, s.idx,
         CASE WHEN lag(s.idx) OVER w IS NULL OR lag(s.idx) OVER w <> s.idx - 1
                OR lag(o.product_name) OVER w IS DISTINCT FROM o.product_name
                OR lag(o.category) OVER w IS DISTINCT FROM o.category
                OR lag(o.supplier) OVER w IS DISTINCT FROM o.supplier
                OR lag(o.cost_price) OVER w IS DISTINCT FROM o.cost_price
                OR lag(o.is_active) OVER w IS DISTINCT FROM o.is_active THEN 1 ELSE 0 END AS st
  FROM one_per_snapshot o JOIN snapshot_seq s ON o.snapshot_date = s.snapshot_date
  WINDOW w AS (PARTITION BY o.product_id ORDER BY s.idx)
), runs AS (
  SELECT *, sum(st) OVER (PARTITION BY product_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM flagged
), versions_p AS (
  SELECT product_id, min(snapshot_date) AS valid_from, max(product_name) AS product_name, max(category) AS category,
         max(supplier) AS supplier, max(cost_price) AS cost_price, bool_or(is_active) AS is_active, max(idx) AS last_idx
  FROM runs GROUP BY product_id, run
), product_history AS (
  SELECT v.product_id, v.valid_from, v.product_name, v.category, v.supplier, v.cost_price, v.is_active,
         s.nxt AS valid_to, s.nxt IS NULL AS is_current
  FROM versions_p v JOIN snapshot_seq s ON s.idx = v.last_idx
)"""

SCD2_PRODUCT_HISTORY_SQL = "WITH " + PRODUCT_HISTORY_CTE + "\nSELECT * FROM product_history"

PRODUCT_CHANGES_BETWEEN_SNAPSHOTS_SQL = "WITH " + PRODUCT_HISTORY_CTE + r"""
, b AS (SELECT * FROM one_per_snapshot WHERE snapshot_date = DATE '2024-04-01')
, a AS (SELECT * FROM one_per_snapshot WHERE snapshot_date = DATE '2024-07-01')
, diff AS (
  SELECT b.*, a.product_name AS a_name, a.category AS a_category, a.supplier AS a_supplier,
         a.cost_price AS a_cost, a.is_active AS a_active
  FROM b JOIN a ON a.product_id = b.product_id
  WHERE b.product_name IS DISTINCT FROM a.product_name OR b.category IS DISTINCT FROM a.category
     OR b.supplier IS DISTINCT FROM a.supplier OR b.cost_price IS DISTINCT FROM a.cost_price
     OR b.is_active IS DISTINCT FROM a.is_active)
SELECT product_id, 'insert' AS change_type, product_name, category, supplier, cost_price, is_active
FROM a WHERE product_id NOT IN (SELECT product_id FROM b)
UNION ALL
SELECT product_id, 'delete', product_name, category, supplier, cost_price, is_active
FROM b WHERE product_id NOT IN (SELECT product_id FROM a)
UNION ALL
SELECT product_id, 'update_preimage', product_name, category, supplier, cost_price, is_active FROM diff
UNION ALL
SELECT product_id, 'update_postimage', a_name, a_category, a_supplier, a_cost, a_active FROM diff
"""

POINT_IN_TIME_MARGIN_BY_CATEGORY_SQL = SILVER_SALES_CTE + ",\n" + PRODUCT_HISTORY_CTE + r"""
, joined AS (
  SELECT s.event_date, s.category, s.total_amount, s.quantity, h.cost_price
  FROM silver s JOIN product_history h
    ON s.product_id = h.product_id AND h.valid_from <= s.event_date
   AND (h.valid_to IS NULL OR s.event_date < h.valid_to)
  WHERE s._is_valid AND s.event_date IS NOT NULL AND h.is_active)
SELECT event_date, category, total_revenue, total_cost, total_revenue - total_cost AS gross_margin,
       CASE WHEN total_revenue <> 0 THEN (total_revenue - total_cost) / total_revenue * 100 END AS margin_pct
FROM (SELECT event_date, category, sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
             sum(cost_price * quantity) AS total_cost
      FROM joined GROUP BY event_date, category)
"""

UPSERT_LISTED_COLUMNS_SQL = UPSERT_BY_KEY_SQL.split("\nSELECT * FROM tgt WHERE NOT EXISTS")[0] + r"""
SELECT coalesce(t.transaction_id, s.transaction_id) AS transaction_id,
       CASE WHEN t.k THEN t.event_date ELSE s.event_date END AS event_date,
       CASE WHEN t.k THEN t.store_id ELSE s.store_id END AS store_id,
       CASE WHEN t.k THEN t.region ELSE s.region END AS region,
       CASE WHEN t.k THEN t.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN t.k THEN t.product_id ELSE s.product_id END AS product_id,
       CASE WHEN t.k THEN t.product_name ELSE s.product_name END AS product_name,
       CASE WHEN t.k THEN t.category ELSE s.category END AS category,
       CASE WHEN s.k THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN t.k THEN t.unit_price ELSE s.unit_price END AS unit_price,
       CASE WHEN t.k THEN t.discount_pct ELSE s.discount_pct END AS discount_pct,
       CASE WHEN s.k THEN s.discount_amount ELSE t.discount_amount END AS discount_amount,
       CASE WHEN s.k THEN s.total_amount ELSE t.total_amount END AS total_amount,
       CASE WHEN t.k THEN t.payment_method ELSE s.payment_method END AS payment_method,
       CASE WHEN t.k THEN t.file_name ELSE s.file_name END AS file_name,
       CASE WHEN t.k THEN t.landed_at ELSE s.landed_at END AS landed_at
FROM (SELECT *, true AS k FROM tgt) t
FULL OUTER JOIN (SELECT *, true AS k FROM src) s ON t.transaction_id IS NOT DISTINCT FROM s.transaction_id
"""

_SOURCE = ("transaction_id", "event_date", "store_id", "region", "customer_id", "product_id", "product_name",
           "category", "quantity", "unit_price", "discount_pct", "discount_amount", "total_amount", "payment_method")

STAGED_FILE_CONFLICTS_SQL = (
    "WITH " + SUBMISSIONS_CTE + ",\n" + FILE_LINES_CTE
    + ",\nlatest_raw AS (SELECT * FROM (SELECT *, row_number() OVER ("
    "PARTITION BY CASE WHEN transaction_id <> '' THEN transaction_id END "
    "ORDER BY landed_at DESC, " + _RAW_ORDER + ") AS rn FROM txn_file_rows) WHERE rn = 1),\n"
    + FILE_LINES_CTE.replace("file_lines AS", "latest_lines AS").replace("FROM txn_file_rows", "FROM latest_raw")
    + r"""
, ls AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY submitted_at DESC, record_id DESC) AS rn
                        FROM staged WHERE transaction_id IS NOT NULL) WHERE rn = 1)
, sa AS (SELECT transaction_id, count(*) AS submissions, max(submitted_at) AS last_submitted
         FROM staged WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
, fa AS (SELECT transaction_id, count(*) AS file_lines, max(landed_at) AS last_landed
         FROM file_lines WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT sa.transaction_id, sa.submissions, fa.file_lines, sa.last_submitted, fa.last_landed,
       CASE WHEN sa.last_submitted >= fa.last_landed THEN 'staged' ELSE 'file' END AS winner,
       (""" + " OR ".join(f"ls.{c} IS DISTINCT FROM l.{c}" for c in _SOURCE) + r""") AS values_differ
FROM sa JOIN fa ON sa.transaction_id = fa.transaction_id
JOIN ls ON ls.transaction_id = sa.transaction_id
JOIN latest_lines l ON l.transaction_id = sa.transaction_id
"""
)

AFFECTED_EVENT_DATES_SQL = (
    "WITH " + _silver_ctes("q4", _Q4) + ",\n"
    + _silver_ctes("oct", "2024-11-01 00:00:00+00", _Q4)
    + r"""
SELECT event_date FROM silver_oct
UNION
SELECT q.event_date FROM silver_q4 q
WHERE EXISTS (SELECT 1 FROM silver_oct o WHERE o.transaction_id IS NOT DISTINCT FROM q.transaction_id)
"""
)

BRONZE_SALES_INGEST_SQL = "WITH " + FILE_LINES_CTE.replace(
    "    file_name, landed_at\n", "    file_name, landed_at, CASE WHEN coupon_code <> '' THEN coupon_code END AS coupon_code\n"
) + ",\n" + SUBMISSIONS_CTE + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method, coupon_code,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS _ingested_at, file_name AS _source_file, DATE '2024-04-01' AS ingestion_date
FROM file_lines
WHERE landed_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
UNION ALL
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method, NULL,
       TIMESTAMPTZ '2024-04-01 06:00:00+00', NULL, DATE '2024-04-01'
FROM staged WHERE submitted_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

APPEND_WITH_NEW_COLUMN_SQL = "WITH " + FILE_LINES_CTE.replace(
    "    file_name, landed_at\n", "    file_name, landed_at, CASE WHEN coupon_code <> '' THEN coupon_code END AS coupon_code\n"
) + r"""
SELECT transaction_id, event_date, store_id, region, customer_id, product_id, product_name, category, quantity,
       unit_price, discount_pct, discount_amount, total_amount, payment_method,
       CASE WHEN landed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN coupon_code END AS coupon_code, file_name
FROM file_lines
"""


def _margin_ctes(suffix: str) -> str:
    enriched = ENRICHED_CTE.replace("enriched AS (", f"enriched_{suffix} AS (").replace("FROM silver s", f"FROM silver_{suffix} s")
    margin = MARGIN_MART_CTE.replace("margin_mart AS (", f"margin_mart_{suffix} AS (").replace(
        "FROM enriched WHERE", f"FROM enriched_{suffix} WHERE")
    return enriched + "," + margin


GOLD_MARGIN_MART_SQL = _TWO_STATES + "," + _margin_ctes("all") + "," + _margin_ctes("mid") + r"""
SELECT * FROM margin_mart_all
UNION ALL
SELECT * FROM margin_mart_mid m
WHERE NOT EXISTS (SELECT 1 FROM margin_mart_all a WHERE a.event_date IS NOT DISTINCT FROM m.event_date)
"""

FULL_REFRESH_RUN_SQL = SILVER_SALES_CTE + "," + ENRICHED_CTE + r"""
SELECT 'products' AS stage, count(*) AS rows FROM product_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
UNION ALL SELECT 'bronze', (SELECT count(*) FROM file_lines) + (SELECT count(*) FROM staged)
UNION ALL SELECT 'silver_read', (SELECT count(*) FROM file_lines) + (SELECT count(*) FROM staged)
UNION ALL SELECT 'silver_merged', count(*) FROM silver
UNION ALL SELECT 'enriched', count(*) FROM enriched
"""

MART_HEALTH_CHECK_SQL = r"""
SELECT * FROM (VALUES ('daily_sales_by_region', true, 'ok'), ('daily_sales_by_category', true, 'ok'),
                      ('daily_margin_by_category', true, 'ok')) AS t(mart, readable, status)
"""

_VALID_CTE = SILVER_SALES_CTE + r""", valid AS (
  SELECT *, trim(customer_id, ' ') AS customer, TRY_CAST(round(total_amount * 100) AS BIGINT) AS cents,
         CAST(date_trunc('month', event_date) AS DATE) AS month
  FROM silver WHERE _is_valid
)"""

MONTHLY_SALES_CUBE_SQL = _VALID_CTE + r"""
SELECT month, region, category, grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, sum(cents) / 100.0 AS revenue, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer) AS customers
FROM valid GROUP BY CUBE (month, region, category)
"""

# Every known date's state is built anew from the versions that had arrived by then.
REVENUE_RESTATEMENT_BY_MONTH_SQL = SILVER_SALES_CTE + r""", known AS (
  SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2025-04-01', INTERVAL 1 MONTH)) AS DATE) AS known_on
), states AS (
  SELECT k.known_on, v.*, row_number() OVER (
    PARTITION BY k.known_on, v.transaction_id
    ORDER BY arrived_at DESC, staged_first DESC, rn) AS nth
  FROM known k JOIN ranked v ON v.arrived_at < CAST(k.known_on AS TIMESTAMP) AT TIME ZONE 'UTC'
), sums AS (
  SELECT known_on,
         CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(date_trunc('month', TRY_CAST(event_date AS DATE)) AS DATE) END AS sale_month,
         sum(TRY_CAST(round(total_amount * 100) AS BIGINT)) AS cents, count(*) AS transactions
  FROM states
  WHERE nth = 1 AND trim(customer_id, ' ') <> '' AND total_amount > 0 AND NOT isnan(total_amount) AND NOT isinf(total_amount)
  GROUP BY ALL
)
SELECT s.known_on, s.sale_month, s.cents / 100.0 AS revenue, s.transactions, (s.cents - coalesce(p.cents, 0)) / 100.0 AS change
FROM sums s LEFT JOIN sums p
  ON p.sale_month IS NOT DISTINCT FROM s.sale_month AND p.known_on = CAST(s.known_on - INTERVAL 1 MONTH AS DATE)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _VALID_CTE + r""", items AS (
  SELECT DISTINCT customer, event_date, product_id FROM valid WHERE event_date IS NOT NULL AND product_id IS NOT NULL
), each_one AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both, any_value(x.n) AS baskets_a,
       any_value(y.n) AS baskets_b,
       count(*) * (SELECT count(*) FROM (SELECT DISTINCT customer, event_date FROM items))
         / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.customer = b.customer AND a.event_date = b.event_date AND a.product_id < b.product_id
JOIN each_one x ON x.product_id = a.product_id JOIN each_one y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

STANDARDIZE_SALES_DIMENSIONS_SQL = SILVER_SALES_CTE + r""", spelled AS (
  SELECT lower(trim(category, ' ')) AS match, trim(category, ' ') AS spelling, count(*) AS n
  FROM silver WHERE trim(category, ' ') <> '' GROUP BY ALL
), usual AS (
  SELECT match, spelling FROM spelled QUALIFY row_number() OVER (PARTITION BY match ORDER BY n DESC, spelling) = 1
), found AS (
  SELECT transaction_id,
         list_extract(list_filter(['North', 'South', 'East', 'West', 'Central'], lambda x: lower(x) = lower(trim(region, ' '))), 1) AS region,
         u.spelling AS category,
         list_extract(list_filter(['Credit Card', 'Debit Card', 'Cash', 'Online Transfer'],
                                  lambda x: lower(x) = lower(trim(payment_method, ' '))), 1) AS payment_method
  FROM silver s LEFT JOIN usual u ON u.match = lower(trim(s.category, ' '))
)
SELECT *, list_filter([CASE WHEN region IS NULL THEN 'region' END, CASE WHEN category IS NULL THEN 'category' END,
                       CASE WHEN payment_method IS NULL THEN 'payment_method' END], lambda x: x IS NOT NULL) AS unknown
FROM found
"""

SILVER_QUALITY_TREND_SQL = SILVER_SALES_CTE.replace("source_file AS _source_file", "source_file AS _source_file, arrived_at") + r"""
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS ingestion_date, count(*) AS rows,
       avg(CAST(customer_id IS NULL OR trim(customer_id, ' ') = '' AS INTEGER)) AS blank_customer_share,
       avg(CAST(total_amount IS NULL OR isnan(total_amount) OR isinf(total_amount) OR total_amount <= 0 AS INTEGER)) AS bad_amount_share,
       avg(CAST(NOT _is_valid AS INTEGER)) AS invalid_share
FROM silver GROUP BY ALL
"""

CUSTOMER_REPEAT_PURCHASES_SQL = _VALID_CTE + r""", counted AS (
  SELECT *, count(*) OVER (PARTITION BY month, customer) > 1 AS again FROM valid WHERE month IS NOT NULL
)
SELECT month, count(DISTINCT customer) AS customers, count(DISTINCT customer) FILTER (again) AS repeat_customers,
       sum(cents) / 100.0 AS revenue, coalesce(sum(cents) FILTER (again), 0) / 100.0 AS repeat_revenue,
       coalesce(sum(cents) FILTER (again), 0) / CAST(sum(cents) AS DOUBLE) AS repeat_share
FROM counted GROUP BY month
"""

CUSTOMER_COHORT_RETENTION_SQL = _VALID_CTE + r""", cohorts AS (
  SELECT customer, min(month) AS cohort_month FROM valid WHERE month IS NOT NULL GROUP BY customer
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, v.month) AS INTEGER) AS months_since,
       count(DISTINCT v.customer) AS customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT v.customer) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention, sum(v.cents) / 100.0 AS revenue
FROM valid v JOIN cohorts c ON c.customer = v.customer JOIN sizes s ON s.cohort_month = c.cohort_month
WHERE v.month IS NOT NULL GROUP BY ALL
"""

# As if the files of the faulty load, September 2024, had never come.
UNDO_LOAD_SQL = SILVER_SALES_CTE.replace(
    "FROM txn_file_rows",
    "FROM txn_file_rows WHERE NOT (landed_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')",
) + f"SELECT {_BUSINESS} FROM silver"

CATALOG_TABLES_RUN_SQL = _TWO_STATES + "," + ",".join(_mart_cte(kind, state) for kind in ("region", "category") for state in ("all", "mid")) + r"""
, region_mart AS (
  SELECT * FROM region_mart_all UNION ALL
  SELECT * FROM region_mart_mid m WHERE NOT EXISTS (
    SELECT 1 FROM region_mart_all a WHERE a.event_date IS NOT DISTINCT FROM m.event_date AND a.region IS NOT DISTINCT FROM m.region)
), category_mart AS (
  SELECT * FROM category_mart_all UNION ALL
  SELECT * FROM category_mart_mid m WHERE NOT EXISTS (
    SELECT 1 FROM category_mart_all a WHERE a.event_date IS NOT DISTINCT FROM m.event_date AND a.category IS NOT DISTINCT FROM m.category)
)
SELECT 'gold_daily_sales_by_region' AS table_name, event_date, region AS group_value, total_revenue, total_transactions, total_units,
       avg_discount_pct AS average FROM region_mart
UNION ALL
SELECT 'gold_daily_sales_by_category', event_date, category, total_revenue, total_transactions, total_units, avg_unit_price FROM category_mart
"""

_SALE_DAY = _VALID_DATE.format(x="event_date")
_COUNTS = "trim(customer_id, ' ') <> '' AND total_amount > 0 AND NOT isnan(total_amount) AND NOT isinf(total_amount)"

MART_FRESHNESS_REPORT_SQL = "WITH " + _silver_ctes("now") + ",\n" + _silver_ctes("then", _Q4) + f""", active AS (
  SELECT DISTINCT product_id FROM product_snapshots WHERE snapshot_date = DATE '2024-10-01' AND is_active
), marts AS (SELECT unnest(['daily_sales_by_region', 'daily_sales_by_category', 'daily_margin_by_category']) AS mart
), old AS (
  SELECT mart, transaction_id, {_SALE_DAY} AS day, arrived_at FROM ranked_then, marts
  WHERE rn = 1 AND {_COUNTS} AND (mart <> 'daily_margin_by_category' OR product_id IN (FROM active))
), late AS (SELECT * FROM ranked_now WHERE rn = 1 AND arrived_at >= TIMESTAMPTZ '{_Q4}'
), changes AS (
  SELECT mart, {_SALE_DAY} AS day, arrived_at FROM late, marts
  WHERE {_COUNTS} AND (mart <> 'daily_margin_by_category' OR product_id IN (FROM active))
  UNION ALL
  SELECT o.mart, o.day, l.arrived_at FROM late l JOIN old o ON o.transaction_id IS NOT DISTINCT FROM l.transaction_id
), found AS (
  SELECT mart, day, arrived_at AS published, NULL AS changed FROM old
  UNION ALL SELECT mart, day, NULL, arrived_at FROM changes
)
SELECT mart, day AS event_date, max(published) AS latest_arrival, min(changed) AS stale_since,
       CAST(greatest(0, coalesce(floor((epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch(min(changed))) / 86400), 0)) AS INTEGER) AS stale_days
FROM found GROUP BY mart, day
"""
