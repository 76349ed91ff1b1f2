"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is a self-contained query over the landing tables, registered
as views under their own names; tests run it next to the Spark job and
compare the results. The shared CTE fragments below state the cleansing and
change-folding rules once.
"""

from __future__ import annotations

_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
_ISO = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
_US = "CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
_MONEY = "TRY_CAST({x} AS DECIMAL(10,2))"


def _f(template: str, x: str) -> str:
    return template.format(x=x)


CRM_CLEAN = f"""
crm_clean AS (
  SELECT
    {_f(_INT, "trim(l.cst_id, ' ')")} AS cst_id,
    l.cst_key,
    trim(l.cst_firstname, ' ') AS cst_firstname,
    trim(l.cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(l.cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Other' END AS cst_marital_status,
    CASE upper(trim(l.cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    {_f(_US, "trim(l.cst_create_date, ' ')")} AS cst_create_date,
    f.file_time AS seq
  FROM crm_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'crm_customer'
)"""

_CRM_COLS = "cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"
_CRM_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _CRM_COLS.split(", "))
_CRM_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _CRM_COLS.split(", "))


def _crm_history(where: str) -> str:
    return f"""
crm_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id, seq ORDER BY {_CRM_DESC}) AS rn
    FROM crm_clean {where}
  ) WHERE rn = 1
),
crm_flagged AS (
  SELECT *, (row_number() OVER w = 1 OR {_CRM_CHANGED}) AS opens
  FROM crm_kept WINDOW w AS (PARTITION BY cst_id ORDER BY seq)
),
crm_history AS (
  SELECT cst_id, {_CRM_COLS}, seq AS __START_AT,
         lead(seq) OVER (PARTITION BY cst_id ORDER BY seq) AS __END_AT
  FROM crm_flagged WHERE opens
)"""


ERP_CLEAN = f"""
erp_clean AS (
  SELECT cid, CASE WHEN cid IS NULL THEN NULL ELSE substr(cid, 4) END AS cid_no, birthday, gender, seq FROM (
    SELECT upper(trim(l.CID, ' ')) AS cid,
           {_f(_ISO, "l.BDATE")} AS birthday,
           CASE upper(trim(l.GEN, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END AS gender,
           f.file_time AS seq
    FROM erp_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'erp_customer'
  )
),
erp_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cid, seq ORDER BY birthday DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM erp_clean
  ) WHERE rn = 1
),
erp_flagged AS (
  SELECT *, (row_number() OVER w = 1 OR birthday IS DISTINCT FROM lag(birthday) OVER w
             OR gender IS DISTINCT FROM lag(gender) OVER w) AS opens
  FROM erp_kept WINDOW w AS (PARTITION BY cid ORDER BY seq)
),
erp_history AS (
  SELECT cid, cid_no, birthday, gender, seq AS __START_AT,
         lead(seq) OVER (PARTITION BY cid ORDER BY seq) AS __END_AT
  FROM erp_flagged WHERE opens
)"""

_SALES_OTHER = "product_key, customer_id, order_date, ship_date, quantity, price, amount, op"
_SALES_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _SALES_OTHER.split(", "))

SALES_CLEAN = f"""
sales_clean AS (
  SELECT l.sls_ord_num AS order_id,
         {_f(_INT, "l.sls_line_item_id")} AS line_item_id,
         l.sls_prd_key AS product_key,
         {_f(_INT, "trim(l.sls_cust_id, ' ')")} AS customer_id,
         {_f(_ISO, "l.sls_order_dt")} AS order_date,
         {_f(_ISO, "l.sls_ship_dt")} AS ship_date,
         {_f(_INT, "l.sls_quantity")} AS quantity,
         {_f(_MONEY, "l.sls_price")} AS price,
         {_f(_MONEY, "l.sls_sales")} AS amount,
         l.sls_op AS op,
         f.file_time AS sequence_time
  FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales'
),
sales_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id
                                 ORDER BY sequence_time DESC, {_SALES_DESC}) AS rn
    FROM sales_clean
  ) WHERE rn = 1
)"""

DIM_CUSTOMERS_ROWS = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()},
dim AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(e.gender, 'n/a') END AS gender,
         e.birthday AS birth_date, c.cst_create_date AS created_date
  FROM (SELECT * FROM crm_history WHERE __END_AT IS NULL) c
  LEFT JOIN (SELECT * FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
  WHERE c.cst_id IS NOT NULL
)"""

CRM_CUSTOMERS_SCD2_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()}
SELECT * FROM crm_history
"""

CRM_CUSTOMERS_SCD1_SQL = f"""
WITH {CRM_CLEAN.strip()}
SELECT cst_id AS customer_id, cst_key AS customer_key, cst_firstname AS first_name, cst_lastname AS last_name,
       cst_marital_status AS marital_status, cst_gndr AS gender, cst_create_date AS create_date,
       cst_firstname || ' ' || cst_lastname AS full_name, coalesce(cst_marital_status = 'Married', false) AS is_married
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY seq DESC, {_CRM_DESC}) AS rn FROM crm_clean
) WHERE rn = 1
"""

ERP_CUSTOMERS_SCD2_SQL = f"""
WITH {ERP_CLEAN.strip()}
SELECT * FROM erp_history
"""

SALES_LINES_SCD1_SQL = f"""
WITH {SALES_CLEAN.strip()}
SELECT * FROM sales_latest
"""

SALES_CDC_DELETES_SQL = f"""
WITH {SALES_CLEAN.strip()}
SELECT * EXCLUDE (op) FROM sales_latest WHERE coalesce(upper(trim(op, ' ')) = 'D', false) = false
"""

PRODUCTS_SCD1_SQL = """
SELECT product_id, product_key, product_name, category, product_line, unit_cost, start_date FROM (
  SELECT l.*, row_number() OVER (PARTITION BY product_id ORDER BY f.file_time DESC,
      product_key DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
      product_line DESC NULLS LAST, unit_cost DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
  FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
) WHERE rn = 1
"""

DIM_CUSTOMERS_SQL = DIM_CUSTOMERS_ROWS + "\nSELECT * FROM dim\n"

FACT_SALES_SQL = f"""
{DIM_CUSTOMERS_ROWS},
{SALES_CLEAN.strip()}
SELECT s.order_id AS sale_id, s.line_item_id, s.customer_id, d.first_name || ' ' || d.last_name AS customer_name,
       s.order_date, s.amount, s.quantity
FROM sales_latest s JOIN dim d ON s.customer_id = d.customer_id
WHERE s.order_id IS NOT NULL
"""

SCD2_CURRENT_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()}
SELECT * EXCLUDE (__END_AT) FROM crm_history WHERE __END_AT IS NULL
"""

CUSTOMERS_AS_OF_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()}
SELECT cst_id, {_CRM_COLS} FROM crm_history
WHERE __START_AT <= TIMESTAMPTZ '2025-06-30 23:59:59+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2025-06-30 23:59:59+00')
"""

CUSTOMER_VERSION_COUNTS_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()},
per AS (SELECT cst_id, count(*) AS versions, count(DISTINCT cst_marital_status) > 1 AS changed
        FROM crm_history GROUP BY cst_id)
SELECT versions, count(*) AS customers, count(*) FILTER (WHERE changed) AS with_status_change
FROM per GROUP BY versions
"""

MISSING_FIELD_REPORT_SQL = DIM_CUSTOMERS_ROWS + """
SELECT 'Missing customer_id' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS count FROM dim
UNION ALL SELECT 'Missing customer_number', count(*) FILTER (WHERE customer_number IS NULL) FROM dim
UNION ALL SELECT 'Missing both names', count(*) FILTER (WHERE first_name IS NULL AND last_name IS NULL) FROM dim
"""

SEGMENT_COUNTS_SQL = DIM_CUSTOMERS_ROWS + """
SELECT gender, marital_status, count(*) AS customer_count FROM dim GROUP BY ALL
"""

AGE_DISTRIBUTION_SQL = DIM_CUSTOMERS_ROWS + """
, aged AS (SELECT (DATE '2026-06-30' - birth_date) / 365.25 AS age FROM dim WHERE birth_date IS NOT NULL)
SELECT CASE WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group, count(*) AS customer_count
FROM aged GROUP BY ALL
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = FACT_SALES_SQL.replace(
    "\nSELECT s.order_id AS sale_id", "\n, fact AS (SELECT s.order_id AS sale_id", 1
) + """)
, per AS (SELECT customer_id, any_value(customer_name) AS customer_name, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
                 count(*) AS lines, count(DISTINCT sale_id) AS orders FROM fact GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank, *
FROM per ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
"""

DECODE_CODES_SQL = """
SELECT 'marital_status' AS attribute, cst_marital_status AS raw_code,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Other' END AS label,
       count(*) AS lines
FROM crm_customer_feed GROUP BY ALL
UNION ALL
SELECT 'gender', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END, count(*)
FROM crm_customer_feed GROUP BY ALL
"""

CREATE_DATE_PARSE_REPORT_SQL = f"""
WITH d AS (
  SELECT file_path, cst_create_date AS raw, {_f(_US, "trim(cst_create_date, ' ')")} AS parsed FROM crm_customer_feed
)
SELECT file_path, count(*) AS lines, count(parsed) AS parsed,
       count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw, ' ') != '' AND parsed IS NULL) AS failed,
       count(*) FILTER (WHERE raw IS NULL OR trim(raw, ' ') = '') AS missing,
       min(parsed) AS min_date, max(parsed) AS max_date
FROM d GROUP BY file_path
"""

DUPLICATE_KEYS_SQL = """
SELECT sls_ord_num, sls_line_item_id, count(*) AS lines, count(DISTINCT file_path) AS files,
       count(DISTINCT (sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_quantity, sls_price, sls_sales, sls_op))
         AS distinct_values
FROM sales_feed GROUP BY sls_ord_num, sls_line_item_id HAVING count(*) > 1
"""

LATE_FILE_REPORT_SQL = """
WITH o AS (
  SELECT f.*, EXISTS (SELECT 1 FROM landed_files g WHERE g.feed = f.feed AND g.landed_at < f.landed_at
                      AND g.file_time > f.file_time) AS out_of_order
  FROM landed_files f
)
SELECT file_path, feed, file_time, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(file_time)) / 3600000000) AS BIGINT) AS lag_hours, out_of_order
FROM o WHERE landed_at > file_time + INTERVAL 1 DAY OR out_of_order
"""

# Query name -> reference SQL, for queries whose every column the SQL states.
BY_QUERY = {
    "crm_customers_scd2": CRM_CUSTOMERS_SCD2_SQL,
    "crm_customers_scd1": CRM_CUSTOMERS_SCD1_SQL,
    "erp_customers_scd2": ERP_CUSTOMERS_SCD2_SQL,
    "sales_lines_scd1": SALES_LINES_SCD1_SQL,
    "sales_cdc_deletes": SALES_CDC_DELETES_SQL,
    "products_scd1": PRODUCTS_SCD1_SQL,
    "scd2_current": SCD2_CURRENT_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "customer_version_counts": CUSTOMER_VERSION_COUNTS_SQL,
    "missing_field_report": MISSING_FIELD_REPORT_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "age_distribution": AGE_DISTRIBUTION_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "decode_codes": DECODE_CODES_SQL,
    "create_date_parse_report": CREATE_DATE_PARSE_REPORT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
}

# Reference SQL for gold tables, stating every column but the build stamp.
WITHOUT_STAMP = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "fact_sales": FACT_SALES_SQL,
}


# -- further reference queries ------------------------------------------------------------

_PRODUCT_LATEST = """
product_latest AS (
  SELECT product_id, product_key, product_name, category, product_line, unit_cost, start_date FROM (
    SELECT l.*, row_number() OVER (PARTITION BY product_id ORDER BY f.file_time DESC,
        product_key DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
        product_line DESC NULLS LAST, unit_cost DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
    FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
  ) WHERE rn = 1
),
dim_products AS (
  SELECT * FROM (
    SELECT """ + _f(_INT, "trim(product_id, ' ')") + """ AS product_id, product_key, trim(product_name, ' ') AS product_name,
           category, nullif(trim(product_line, ' '), '') AS product_line, """ + _f(_MONEY, "unit_cost") + """ AS unit_cost,
           """ + _f(_ISO, "start_date") + """ AS start_date
    FROM product_latest
  ) WHERE product_id IS NOT NULL
)"""

FACT_TWO_DIMS_ROWS = f"""
{DIM_CUSTOMERS_ROWS},
{SALES_CLEAN.strip()},
{_PRODUCT_LATEST.strip()},
fact2 AS (
  SELECT s.order_id AS sale_id, s.line_item_id, s.customer_id, s.product_key, p.category, p.unit_cost,
         s.order_date, s.quantity, s.amount
  FROM sales_latest s JOIN dim d ON s.customer_id = d.customer_id
  LEFT JOIN (SELECT * FROM dim_products QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY product_id) = 1) p
    ON s.product_key = p.product_key
  WHERE s.order_id IS NOT NULL
)"""

FACT_SALES_TWO_DIMS_SQL = FACT_TWO_DIMS_ROWS + "\nSELECT * FROM fact2\n"

DIM_PRODUCTS_SQL = "WITH " + _PRODUCT_LATEST.strip() + "\nSELECT * FROM dim_products\n"

SALES_BY_MONTH_CATEGORY_SQL = FACT_TWO_DIMS_ROWS + """
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       count(DISTINCT customer_id) AS customers
FROM fact2 GROUP BY ALL
"""

PRODUCT_RANK_IN_CATEGORY_SQL = FACT_TWO_DIMS_ROWS + """
, per AS (SELECT category, product_key, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
                 CAST(sum(amount) AS DECIMAL(20,2)) AS amount
          FROM fact2 WHERE category IS NOT NULL GROUP BY ALL)
SELECT category, position, product_key, quantity, amount FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY quantity DESC, product_key) AS INTEGER) AS position
  FROM per
) WHERE position <= 3
"""

PRODUCT_COST_HISTORY_SQL = f"""
WITH c AS (
  SELECT l.product_key, {_f(_ISO, "l.start_date")} AS valid_from, {_f(_MONEY, "l.unit_cost")} AS unit_cost,
         trim(l.product_name, ' ') AS product_name, l.category, f.file_time
  FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key, valid_from ORDER BY file_time DESC,
        unit_cost DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM c WHERE product_key IS NOT NULL AND valid_from IS NOT NULL
  ) WHERE rn = 1
)
SELECT product_key, valid_from, lead(valid_from) OVER (PARTITION BY product_key ORDER BY valid_from) AS valid_to,
       unit_cost, product_name, category
FROM k
"""

SALES_COST_AT_ORDER_DATE_SQL = f"""
WITH {SALES_CLEAN.strip()},
ph AS ({PRODUCT_COST_HISTORY_SQL.replace(chr(10) + 'WITH c AS', 'WITH c AS', 1)})
SELECT s.order_id, s.line_item_id, s.product_key, s.order_date, p.valid_from, p.unit_cost,
       CAST(s.amount - p.unit_cost * s.quantity AS DECIMAL(22,2)) AS margin
FROM sales_latest s LEFT JOIN ph p ON s.product_key = p.product_key AND p.valid_from <= s.order_date
     AND (p.valid_to IS NULL OR s.order_date < p.valid_to)
"""

SALES_CUSTOMER_VERSION_AT_ORDER_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()},
{SALES_CLEAN.strip()}
SELECT s.order_id, s.line_item_id, s.customer_id, h.__START_AT AS version_start,
       h.cst_marital_status AS marital_status, h.cst_lastname AS last_name
FROM sales_latest s LEFT JOIN crm_history h ON h.cst_id = s.customer_id
     AND h.__START_AT <= CAST(s.order_date AS TIMESTAMPTZ)
     AND (h.__END_AT IS NULL OR CAST(s.order_date AS TIMESTAMPTZ) < h.__END_AT)
"""

CDC_DEDUP_SQL = f"""
WITH {SALES_CLEAN.strip()}
SELECT order_id, line_item_id, sequence_time, product_key, customer_id, order_date, quantity, amount, op, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id, sequence_time ORDER BY {_SALES_DESC}) AS rn,
         count(*) OVER (PARTITION BY order_id, line_item_id, sequence_time) AS copies
  FROM sales_clean
) WHERE rn = 1
"""

SCD2_AUDIT_VIEW_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()}
SELECT cst_id, cst_key, cst_marital_status, cst_lastname, __START_AT AS valid_from, __END_AT AS valid_to,
       __END_AT IS NULL AS is_current
FROM crm_history
"""

ORPHAN_SALES_SQL = f"""
{DIM_CUSTOMERS_ROWS},
{SALES_CLEAN.strip()}
SELECT order_id, line_item_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason, amount
FROM sales_latest s WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = s.customer_id)
"""

CUSTOMERS_WITH_SALES_SQL = f"""
{DIM_CUSTOMERS_ROWS},
{SALES_CLEAN.strip()}
SELECT customer_id, customer_number,
       EXISTS (SELECT 1 FROM sales_latest s WHERE s.customer_id = d.customer_id) AS has_sales
FROM dim d
"""

NULL_PROFILE_SQL = DIM_CUSTOMERS_ROWS + """
SELECT column_name, total, non_null, total - non_null AS nulls FROM (
  UNPIVOT (SELECT count(*) AS total, count(customer_id) AS customer_id, count(customer_number) AS customer_number,
                  count(first_name) AS first_name, count(last_name) AS last_name, count(marital_status) AS marital_status,
                  count(gender) AS gender, count(birth_date) AS birth_date, count(created_date) AS created_date FROM dim)
  ON customer_id, customer_number, first_name, last_name, marital_status, gender, birth_date, created_date
  INTO NAME column_name VALUE non_null
)
"""

LAYER_RECONCILIATION_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()},
dim AS (
  SELECT c.cst_id FROM (SELECT * FROM crm_history WHERE __END_AT IS NULL) c
  LEFT JOIN (SELECT * FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
  WHERE c.cst_id IS NOT NULL
)
SELECT 'Silver CRM Customers' AS source, count(*) AS record_count FROM crm_history WHERE __END_AT IS NULL
UNION ALL SELECT 'Gold Dim Customers', count(*) FROM dim
"""

RECENT_CUSTOMERS_TOP20_SQL = DIM_CUSTOMERS_ROWS + """
SELECT customer_id, first_name, last_name, created_date, CAST(DATE '2026-06-30' - created_date AS INTEGER) AS days_since_created
FROM dim WHERE created_date IS NOT NULL ORDER BY created_date DESC, customer_id LIMIT 20
"""

CUSTOMER_ORDER_SPAN_SQL = FACT_SALES_SQL.replace(
    "\nSELECT s.order_id AS sale_id", "\n, fact AS (SELECT s.order_id AS sale_id", 1
) + """)
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order, count(DISTINCT sale_id) AS orders,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS active_days
FROM fact GROUP BY customer_id
"""

REVENUE_BY_SEGMENT_MONTH_SQL = FACT_SALES_SQL.replace(
    "\nSELECT s.order_id AS sale_id", "\n, fact AS (SELECT d.gender, d.marital_status, s.order_id AS sale_id", 1
) + """)
, per AS (SELECT date_trunc('month', order_date)::DATE AS order_month, gender, marital_status, customer_id,
                 count(*) AS n, sum(amount) AS amt FROM fact GROUP BY ALL)
SELECT order_month, gender, marital_status, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(amt) AS DECIMAL(20,2)) AS revenue,
       count(*) AS buyers, max(n) / sum(n) AS hot_share
FROM per GROUP BY ALL
"""

CUSTOMER_MATCH_FULL_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()},
{ERP_CLEAN.strip()},
j AS (
  SELECT c.cst_key, e.cid, e.birthday
  FROM (SELECT cst_key FROM crm_history WHERE __END_AT IS NULL AND cst_key IS NOT NULL) c
  FULL JOIN (SELECT cid, birthday FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
)
SELECT CASE WHEN cst_key IS NOT NULL AND cid IS NOT NULL THEN 'both' WHEN cst_key IS NOT NULL THEN 'crm_only'
            ELSE 'erp_only' END AS match,
       count(*) AS customers, count(birthday) AS with_birthday
FROM j GROUP BY ALL
"""

CUSTOMER_KEY_NORMALISE_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()},
keys AS (SELECT DISTINCT cst_key AS k FROM crm_history WHERE __END_AT IS NULL AND cst_key IS NOT NULL)
SELECT CASE WHEN e.cid IN (SELECT k FROM keys) THEN 'plain' WHEN e.cid_no IN (SELECT k FROM keys) THEN 'prefixed'
            ELSE 'unmatched' END AS cid_form, count(*) AS erp_customers
FROM erp_history e WHERE e.__END_AT IS NULL GROUP BY ALL
"""

GENDER_SOURCE_PRECEDENCE_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()}
SELECT c.cst_gndr AS crm_gender, e.gender AS erp_gender,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(e.gender, 'n/a') END AS gender, count(*) AS customers
FROM (SELECT * FROM crm_history WHERE __END_AT IS NULL) c
LEFT JOIN (SELECT * FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
WHERE c.cst_id IS NOT NULL GROUP BY ALL
"""

UNPARSEABLE_VALUES_REPORT_SQL = f"""
WITH cols AS (
  SELECT 'crm_customer' AS feed, 'cst_id' AS column_name, cst_id AS v, {_f(_INT, "trim(cst_id, ' ')")} IS NOT NULL AS ok FROM crm_customer_feed
  UNION ALL SELECT 'crm_customer', 'cst_create_date', cst_create_date, {_f(_US, "trim(cst_create_date, ' ')")} IS NOT NULL FROM crm_customer_feed
  UNION ALL SELECT 'erp_customer', 'BDATE', BDATE, {_f(_ISO, "BDATE")} IS NOT NULL FROM erp_customer_feed
  UNION ALL SELECT 'sales', 'sls_line_item_id', sls_line_item_id, {_f(_INT, "sls_line_item_id")} IS NOT NULL FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_quantity', sls_quantity, {_f(_INT, "sls_quantity")} IS NOT NULL FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_cust_id', sls_cust_id, {_f(_INT, "trim(sls_cust_id, ' ')")} IS NOT NULL FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_order_dt', sls_order_dt, {_f(_ISO, "sls_order_dt")} IS NOT NULL FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_ship_dt', sls_ship_dt, {_f(_ISO, "sls_ship_dt")} IS NOT NULL FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_price', sls_price, regexp_full_match(sls_price, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?') FROM sales_feed
  UNION ALL SELECT 'sales', 'sls_sales', sls_sales, regexp_full_match(sls_sales, '-?[0-9]{{1,8}}([.][0-9]{{1,2}})?') FROM sales_feed
)
SELECT feed, column_name, count(*) AS lines, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(ok, false)) AS unparseable
FROM cols GROUP BY ALL
"""

DERIVE_COLUMNS_SQL = f"""
SELECT upper(trim(CID, ' ')) AS cid,
       CASE upper(trim(GEN, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END AS gender,
       file_path, {_f(_ISO, "BDATE")} AS birthday,
       CASE WHEN CID IS NULL THEN NULL ELSE substr(upper(trim(CID, ' ')), 4) END AS cid_no
FROM erp_customer_feed
"""

RENAME_COLUMNS_SQL = """
SELECT sls_ord_num AS sale_ref, sls_line_item_id AS line_item_id, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_quantity, sls_price, sls_sales, sls_op, file_path
FROM sales_feed
"""

CONTROL_TABLE_UPDATE_SQL = """
SELECT config_id, scd_type, CASE WHEN coalesce(scd_type = 2 AND is_active, false) THEN false ELSE is_active END AS is_active,
       coalesce(scd_type = 2 AND is_active, false) AS changed
FROM silver_config
"""

CONTROL_TABLE_DELETE_SQL = """
SELECT config_id, target_gold_table, table_type FROM gold_config WHERE NOT coalesce(is_active = false, false)
"""

CONTROL_TABLE_APPEND_SQL = """
SELECT config_id, target_silver_table, scd_type, is_active, layer FROM silver_config
UNION ALL SELECT (SELECT max(config_id) + 1 FROM silver_config), 'dw.silver.products_history', 2, true, 'silver'
"""

_ACTIVE_FEED_LINES = """
feed_lines AS (
  SELECT 'crm_customer' AS feed, file_path, cst_key IS NULL AS dropped,
         cst_email IS NOT NULL AND cst_key IS NOT NULL AS rescued FROM crm_customer_feed
  UNION ALL SELECT 'erp_customer', file_path, CID IS NULL, false FROM erp_customer_feed
  UNION ALL SELECT 'sales', file_path, sls_ord_num IS NULL, false FROM sales_feed
  UNION ALL SELECT 'products', file_path, false, false FROM product_feed
)"""

BRONZE_NOT_NULL_GATE_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
lines AS (SELECT l.* FROM feed_lines l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = l.feed)
SELECT b.table_name AS feed, b.data_quality_rules AS rule_column,
       count(*) FILTER (WHERE NOT dropped) AS passed, count(*) FILTER (WHERE dropped) AS dropped
FROM bronze_config b JOIN lines l ON l.feed = b.table_name WHERE b.is_active GROUP BY ALL
"""

FILE_INGEST_AUDIT_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
o AS (
  SELECT f.*, EXISTS (SELECT 1 FROM landed_files g WHERE g.feed = f.feed AND g.landed_at < f.landed_at
                      AND g.file_time > f.file_time) AS out_of_order
  FROM landed_files f
)
SELECT o.file_path, o.feed, count(l.file_path) AS lines, count(*) FILTER (WHERE l.dropped) AS dropped,
       count(*) FILTER (WHERE l.rescued) AS rescued,
       (o.landed_at > o.file_time + INTERVAL 1 DAY OR o.out_of_order) AS late
FROM o JOIN bronze_config b ON b.table_name = o.feed AND b.is_active
LEFT JOIN feed_lines l ON l.file_path = o.file_path AND l.feed = o.feed
GROUP BY o.file_path, o.feed, o.landed_at, o.file_time, o.out_of_order
"""

INGEST_INCREMENTAL_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
files AS (SELECT f.feed, date_trunc('month', f.landed_at)::DATE AS batch_month, f.file_path FROM landed_files f
          JOIN bronze_config b ON b.table_name = f.feed AND b.is_active)
SELECT f.feed, f.batch_month, count(DISTINCT f.file_path) AS new_files,
       count(l.file_path) FILTER (WHERE NOT l.dropped) AS new_lines
FROM files f LEFT JOIN feed_lines l ON l.file_path = f.file_path AND l.feed = f.feed
GROUP BY ALL
"""

GATE_METRICS_STREAM_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
files AS (SELECT f.feed, date_trunc('month', f.landed_at)::DATE AS batch_month, f.file_path FROM landed_files f
          JOIN bronze_config b ON b.table_name = f.feed AND b.is_active)
SELECT f.feed, f.batch_month, count(l.file_path) FILTER (WHERE NOT l.dropped) AS passed,
       count(l.file_path) FILTER (WHERE l.dropped) AS dropped
FROM files f LEFT JOIN feed_lines l ON l.file_path = f.file_path AND l.feed = f.feed
GROUP BY ALL
"""

BY_QUERY.update({
    "dim_products": None,
    "product_cost_history": PRODUCT_COST_HISTORY_SQL,
    "sales_cost_at_order_date": SALES_COST_AT_ORDER_DATE_SQL,
    "sales_customer_version_at_order": SALES_CUSTOMER_VERSION_AT_ORDER_SQL,
    "cdc_dedup": CDC_DEDUP_SQL,
    "scd2_audit_view": SCD2_AUDIT_VIEW_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "customers_with_sales": CUSTOMERS_WITH_SALES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "recent_customers_top20": RECENT_CUSTOMERS_TOP20_SQL,
    "customer_order_span": CUSTOMER_ORDER_SPAN_SQL,
    "revenue_by_segment_month": REVENUE_BY_SEGMENT_MONTH_SQL,
    "customer_match_full": CUSTOMER_MATCH_FULL_SQL,
    "customer_key_normalise": CUSTOMER_KEY_NORMALISE_SQL,
    "gender_source_precedence": GENDER_SOURCE_PRECEDENCE_SQL,
    "unparseable_values_report": UNPARSEABLE_VALUES_REPORT_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "control_table_update": CONTROL_TABLE_UPDATE_SQL,
    "control_table_delete": CONTROL_TABLE_DELETE_SQL,
    "control_table_append": CONTROL_TABLE_APPEND_SQL,
    "sales_by_month_category": SALES_BY_MONTH_CATEGORY_SQL,
    "product_rank_in_category": PRODUCT_RANK_IN_CATEGORY_SQL,
    "bronze_not_null_gate": BRONZE_NOT_NULL_GATE_SQL,
    "file_ingest_audit": FILE_INGEST_AUDIT_SQL,
    "ingest_incremental": INGEST_INCREMENTAL_SQL,
    "gate_metrics_stream": GATE_METRICS_STREAM_SQL,
})
del BY_QUERY["dim_products"]
WITHOUT_STAMP.update({
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales_two_dims": FACT_SALES_TWO_DIMS_SQL,
})


def _generic_history(table: str, key: str, seq: str, tie: str, track: str) -> str:
    return f"""
WITH k AS (
  SELECT * FROM (
    SELECT {key}, {seq}, {tie}, {track},
           row_number() OVER (PARTITION BY {key}, {seq} ORDER BY {tie} DESC NULLS LAST, {track} DESC NULLS LAST) AS rn
    FROM {table} WHERE {seq} IS NOT NULL
  ) WHERE rn = 1
),
f AS (
  SELECT *, (row_number() OVER w = 1 OR {track} IS DISTINCT FROM lag({track}) OVER w) AS opens
  FROM k WINDOW w AS (PARTITION BY {key} ORDER BY {seq})
)
SELECT {key}, {track}, {tie}, {seq} AS __START_AT, lead({seq}) OVER (PARTITION BY {key} ORDER BY {seq}) AS __END_AT
FROM f WHERE opens
"""


EVENTS_HISTORY_SQL = _generic_history("events", "user_id", "ts", "event_id", "event_type")
ORDER_STATUS_HISTORY_SQL = _generic_history("orders", "o_custkey", "o_orderdate", "o_orderkey", "o_orderstatus")
BY_QUERY.update({"events_history": EVENTS_HISTORY_SQL, "order_status_history": ORDER_STATUS_HISTORY_SQL})


BRONZE_INGEST_FEEDS_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
lines AS (SELECT l.* FROM feed_lines l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = l.feed)
SELECT b.table_name, (SELECT count(*) FROM landed_files f WHERE f.feed = b.table_name) AS files,
       count(l.file_path) AS rows_in, count(*) FILTER (WHERE l.dropped) AS rows_dropped,
       count(*) FILTER (WHERE NOT l.dropped) AS rows_written, count(*) FILTER (WHERE l.rescued) AS rows_rescued
FROM bronze_config b LEFT JOIN lines l ON l.feed = b.table_name WHERE b.is_active GROUP BY b.table_name
"""

INGEST_RESCUED_DATA_SQL = """
SELECT 'crm_customer' AS feed, l.file_path, json_object('cst_email', l.cst_email)::VARCHAR AS rescued
FROM crm_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'crm_customer'
WHERE l.cst_email IS NOT NULL AND list_contains(list_transform(string_split(f.header, ','), lambda x: trim(x)), 'cst_email')
"""

INGEST_LINEAGE_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()}
SELECT f.feed, f.file_path, regexp_extract(f.file_path, '([^/]*)$', 1) AS file_name, f.file_time AS file_modification_time,
       count(l.file_path) FILTER (WHERE NOT l.dropped) AS lines
FROM landed_files f JOIN bronze_config b ON b.table_name = f.feed AND b.is_active
LEFT JOIN feed_lines l ON l.file_path = f.file_path AND l.feed = f.feed
GROUP BY f.feed, f.file_path, f.file_time
"""

BRONZE_RESTART_RESUME_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
runs AS (SELECT * FROM (VALUES (1), (2), (3)) t(run)),
files AS (
  SELECT f.feed, f.file_path, CASE WHEN f.landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS run
  FROM landed_files f JOIN bronze_config b ON b.table_name = f.feed AND b.is_active
),
per AS (
  SELECT f.feed, f.run, count(DISTINCT f.file_path) AS files_read, count(l.file_path) FILTER (WHERE NOT l.dropped) AS rows_written
  FROM files f LEFT JOIN feed_lines l ON l.file_path = f.file_path AND l.feed = f.feed GROUP BY ALL
)
SELECT b.table_name, CAST(r.run AS INTEGER) AS run, coalesce(p.files_read, 0) AS files_read, coalesce(p.rows_written, 0) AS rows_written
FROM bronze_config b CROSS JOIN runs r LEFT JOIN per p ON p.feed = b.table_name AND p.run = r.run
WHERE b.is_active
"""

INGEST_SCHEMA_TRACKING_SQL = """
WITH firsts AS (
  SELECT feed, arg_min(header, (landed_at, file_path)) AS header FROM landed_files GROUP BY feed
),
frozen AS (SELECT feed, list_transform(string_split(header, ','), lambda x: trim(x)) AS cols FROM firsts),
hdrs AS (SELECT feed, list_transform(string_split(header, ','), lambda x: trim(x)) AS h FROM landed_files),
drift AS (
  SELECT d.feed, list_sort(list_distinct(list(d.c))) AS drifted FROM (
    SELECT h.feed, unnest(h.h) AS c FROM hdrs h
  ) d JOIN frozen z ON z.feed = d.feed WHERE NOT list_contains(z.cols, d.c) GROUP BY d.feed
),
missing AS (
  SELECT h.feed, count(*) FILTER (WHERE len(list_filter(z.cols, lambda c: NOT list_contains(h.h, c))) > 0) AS n
  FROM hdrs h JOIN frozen z ON z.feed = h.feed GROUP BY h.feed
)
SELECT z.feed, z.cols AS frozen_columns, coalesce(d.drifted, []::VARCHAR[]) AS drifted_columns, m.n AS missing_files
FROM frozen z LEFT JOIN drift d ON d.feed = z.feed LEFT JOIN missing m ON m.feed = z.feed
"""

EXPECT_RULE_SET_SQL = DIM_CUSTOMERS_ROWS.replace("  WHERE c.cst_id IS NOT NULL\n", "") + """
SELECT 'valid_customer_id' AS rule_name, 'DROP' AS action, count(*) FILTER (WHERE customer_id IS NOT NULL) AS passed,
       count(*) FILTER (WHERE customer_id IS NULL) AS failed FROM dim
UNION ALL SELECT 'adult', 'WARN', count(*) FILTER (WHERE coalesce(birth_date <= DATE '2008-06-30', false)),
       count(*) FILTER (WHERE NOT coalesce(birth_date <= DATE '2008-06-30', false)) FROM dim
UNION ALL SELECT 'known_gender', 'DROP', count(*) FILTER (WHERE coalesce(gender != 'n/a', false)),
       count(*) FILTER (WHERE NOT coalesce(gender != 'n/a', false)) FROM dim
UNION ALL SELECT 'quality_check', 'DROP', count(created_date), count(*) - count(created_date) FROM dim
"""

FILTER_WHERE_RESOLVABLE_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()}
SELECT c.cst_id, c.cst_key, e.birthday, e.gender
FROM (SELECT * FROM crm_history WHERE __END_AT IS NULL AND cst_marital_status = 'Married') c
LEFT JOIN (SELECT * FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
"""

ENRICHED_SALES_SQL = FACT_SALES_SQL.replace(
    "\nSELECT s.order_id AS sale_id, s.line_item_id, s.customer_id, d.first_name || ' ' || d.last_name AS customer_name,\n"
    "       s.order_date, s.amount, s.quantity",
    "\nSELECT s.order_id AS sale_id, d.first_name || ' ' || d.last_name AS customer_name, s.amount", 1,
).replace("WHERE s.order_id IS NOT NULL", "WHERE coalesce(s.amount > 0, false)")

SALES_SUMMARY_SQL = f"""
WITH {SALES_CLEAN.strip()}
SELECT order_date, amount AS total_sales, quantity FROM sales_latest WHERE order_date >= DATE '2025-01-01'
"""

CURRENT_CUSTOMERS_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()}
SELECT cst_id AS customer_id, cst_firstname || ' ' || cst_lastname AS full_name FROM crm_history WHERE __END_AT IS NULL
"""

SELECT_LIST_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("WHERE cst_id IS NOT NULL").strip()}
SELECT lower(cst_key) AS cst_key, lower(cst_key) AS key_copy, cst_id AS customer_id,
       substr(cst_firstname, 1, 1) || substr(cst_lastname, 1, 1) AS initials
FROM crm_history WHERE __END_AT IS NULL
"""

BY_QUERY.update({
    "bronze_ingest_feeds": BRONZE_INGEST_FEEDS_SQL,
    "ingest_rescued_data": INGEST_RESCUED_DATA_SQL,
    "ingest_lineage": INGEST_LINEAGE_SQL,
    "bronze_restart_resume": BRONZE_RESTART_RESUME_SQL,
    "ingest_schema_tracking": INGEST_SCHEMA_TRACKING_SQL,
    "expect_rule_set": EXPECT_RULE_SET_SQL,
    "filter_where_resolvable": FILTER_WHERE_RESOLVABLE_SQL,
})
WITHOUT_STAMP.update({
    "enriched_sales": ENRICHED_SALES_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "current_customers": CURRENT_CUSTOMERS_SQL,
    "gold_fail_rule_keeps_table": DIM_CUSTOMERS_SQL,
    "select_list": SELECT_LIST_SQL,
})


GOLD_STREAMING_SALES_SQL = f"""
{DIM_CUSTOMERS_ROWS},
{SALES_CLEAN.strip()}
SELECT s.order_id, s.line_item_id, s.customer_id, d.first_name || ' ' || d.last_name AS customer_name,
       s.order_date, s.amount, s.op, s.sequence_time
FROM sales_clean s JOIN dim d ON s.customer_id = d.customer_id
"""

STREAM_TABLE_READ_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
lines AS (SELECT l.* FROM feed_lines l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = l.feed)
SELECT b.table_name AS feed, count(*) FILTER (WHERE NOT l.dropped) AS staging_rows
FROM bronze_config b JOIN silver_config s ON split_part(s.source_bronze_table, '.', -1) = b.table_name AND s.is_active
JOIN lines l ON l.feed = b.table_name WHERE b.is_active GROUP BY b.table_name
"""

INGEST_FORMATS_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
lines AS (SELECT l.* FROM feed_lines l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = l.feed),
formats AS (SELECT * FROM (VALUES ('csv'), ('json'), ('parquet')) t(file_format))
SELECT b.table_name AS feed, x.file_format, count(*) FILTER (WHERE NOT l.dropped) AS rows_written,
       count(*) FILTER (WHERE l.rescued) AS rows_rescued
FROM bronze_config b JOIN lines l ON l.feed = b.table_name CROSS JOIN formats x
WHERE b.is_active AND b.table_name IN ('crm_customer', 'erp_customer', 'sales') GROUP BY ALL
"""


def _sales_latest_before(cutoff: str | None) -> str:
    where = "" if cutoff is None else f"WHERE f.landed_at < TIMESTAMPTZ '{cutoff}+00'"
    return SALES_CLEAN.strip().replace(
        "FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales'\n)",
        f"FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales' {where}\n)", 1)


CHANGE_FEED_SQL = f"""
WITH {_sales_latest_before('2026-06-01 00:00:00').replace('sales_clean', 'b_clean').replace('sales_latest', 'b_latest')},
{_sales_latest_before(None).replace('sales_clean', 'a_clean').replace('sales_latest', 'a_latest')},
b AS (SELECT * EXCLUDE (op) FROM b_latest WHERE NOT coalesce(upper(trim(op, ' ')) = 'D', false)),
a AS (SELECT * EXCLUDE (op) FROM a_latest WHERE NOT coalesce(upper(trim(op, ' ')) = 'D', false)),
j AS (SELECT b.*, b.sequence_time IS NOT NULL AS in_b, a.sequence_time IS NOT NULL AS in_a,
             coalesce(b.order_id, a.order_id) AS k_order, coalesce(b.line_item_id, a.line_item_id) AS k_line,
             a.amount AS a_amount, a.quantity AS a_quantity,
             (b.product_key IS NOT DISTINCT FROM a.product_key AND b.customer_id IS NOT DISTINCT FROM a.customer_id
              AND b.order_date IS NOT DISTINCT FROM a.order_date AND b.ship_date IS NOT DISTINCT FROM a.ship_date
              AND b.quantity IS NOT DISTINCT FROM a.quantity AND b.price IS NOT DISTINCT FROM a.price
              AND b.amount IS NOT DISTINCT FROM a.amount AND b.sequence_time IS NOT DISTINCT FROM a.sequence_time) AS same
      FROM b FULL JOIN a ON b.order_id IS NOT DISTINCT FROM a.order_id AND b.line_item_id IS NOT DISTINCT FROM a.line_item_id)
SELECT k_order AS order_id, k_line AS line_item_id,
       CASE WHEN NOT in_b THEN 'insert' WHEN NOT in_a THEN 'delete' ELSE 'update' END AS change_type,
       amount AS amount_before, a_amount AS amount_after, quantity AS quantity_before, a_quantity AS quantity_after
FROM j WHERE NOT in_b OR NOT in_a OR NOT same
"""

SCD2_TRACKED_COLUMNS_SQL = f"""
WITH {CRM_CLEAN.strip()},
crm_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id, seq ORDER BY {_CRM_DESC}) AS rn
    FROM crm_clean WHERE cst_id IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (row_number() OVER w = 1 OR cst_marital_status IS DISTINCT FROM lag(cst_marital_status) OVER w
             OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER w) AS opens
  FROM crm_kept WINDOW w AS (PARTITION BY cst_id ORDER BY seq)
),
numbered AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY cst_id ORDER BY seq) AS version FROM flagged),
last_rows AS (
  SELECT *, min(seq) OVER (PARTITION BY cst_id, version) AS start_at,
         row_number() OVER (PARTITION BY cst_id, version ORDER BY seq DESC) AS rn_last
  FROM numbered
)
SELECT cst_id, {_CRM_COLS}, start_at AS __START_AT, lead(start_at) OVER (PARTITION BY cst_id ORDER BY start_at) AS __END_AT
FROM last_rows WHERE rn_last = 1
"""

SILVER_RULE_QUARANTINE_SQL = """
WITH staged AS (
  SELECT TRY_CAST(trim(l.cst_id) AS INTEGER) AS cst_id
  FROM crm_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'crm_customer'
  WHERE l.cst_key IS NOT NULL
),
sales AS (
  SELECT TRY_CAST(l.sls_quantity AS INTEGER) AS q
  FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales'
  WHERE l.sls_ord_num IS NOT NULL
)
SELECT CAST(1 AS BIGINT) AS config_id, 'valid_id' AS rule_name, 'DROP' AS action,
       count(cst_id) AS passed, count(*) - count(cst_id) AS failed FROM staged
UNION ALL
SELECT 3, 'positive_quantity', 'WARN', count(*) FILTER (WHERE coalesce(q > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(q > 0, false)) FROM sales
"""

BY_QUERY.update({
    "ingest_formats": INGEST_FORMATS_SQL,
    "change_feed": CHANGE_FEED_SQL,
    "scd2_tracked_columns": SCD2_TRACKED_COLUMNS_SQL,
    "silver_rule_quarantine": SILVER_RULE_QUARANTINE_SQL,
})


# The control rows' own silver expressions, in DuckDB, for the config-driven targets.
_CFG_CRM = """
cfg_crm AS (
  SELECT TRY_CAST(trim(l.cst_id) AS INTEGER) AS cst_id, l.cst_key, trim(l.cst_firstname) AS cst_firstname,
         trim(l.cst_lastname) AS cst_lastname,
         CASE upper(trim(l.cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Other' END AS cst_marital_status,
         CASE upper(trim(l.cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
         TRY_CAST(try_strptime(trim(l.cst_create_date), '%m/%d/%Y') AS DATE) AS cst_create_date,
         l.file_path, f.file_time AS seq
  FROM crm_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'crm_customer'
  WHERE l.cst_key IS NOT NULL
)"""

_CFG_ERP = """
cfg_erp AS (
  SELECT upper(trim(l.CID)) AS cid,
         CASE upper(trim(l.GEN)) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' END AS gender,
         l.file_path, TRY_CAST(try_strptime(l.BDATE, '%Y-%m-%d') AS DATE) AS birthday,
         substr(upper(trim(l.CID)), 4) AS cid_no, f.file_time AS seq
  FROM erp_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'erp_customer'
  WHERE l.CID IS NOT NULL
)"""


def _cfg_scd2(src: str, key: str, business: list[str]) -> str:
    desc = ", ".join(f"{c} DESC NULLS LAST" for c in business)
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in business)
    return f"""
{src}_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, seq ORDER BY {desc}) AS rn FROM {src}) WHERE rn = 1
),
{src}_hist AS (
  SELECT *, lead(seq) OVER (PARTITION BY {key} ORDER BY seq) AS end_at FROM (
    SELECT *, (row_number() OVER w = 1 OR {changed}) AS opens FROM {src}_kept WINDOW w AS (PARTITION BY {key} ORDER BY seq)
  ) WHERE opens
)"""


SILVER_APPLY_CHANGES_SQL = f"""
WITH {_CFG_CRM.strip()},
{_CFG_ERP.strip()},
{_cfg_scd2("cfg_crm", "cst_id", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]).strip()},
{_cfg_scd2("cfg_erp", "cid", ["gender", "birthday", "cid_no"]).strip()},
sales_keys AS (
  SELECT DISTINCT l.sls_ord_num, TRY_CAST(l.sls_line_item_id AS INTEGER) AS line_item_id
  FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales' WHERE l.sls_ord_num IS NOT NULL
),
product_keys AS (
  SELECT DISTINCT l.product_id FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
)
SELECT 'dw.silver.crm_customer' AS target_silver_table, 2 AS scd_type, count(*) AS rows,
       count(*) FILTER (WHERE end_at IS NULL) AS current_rows, count(DISTINCT coalesce(cst_id, -2147483648)) AS distinct_keys
FROM cfg_crm_hist
UNION ALL
SELECT 'dw.silver.erp_customers', 2, count(*), count(*) FILTER (WHERE end_at IS NULL), count(DISTINCT coalesce(cid, chr(0))) FROM cfg_erp_hist
UNION ALL
SELECT 'dw.silver.crm_sale', 1, count(*), count(*), count(*) FROM sales_keys
UNION ALL
SELECT 'dw.silver.products', 1, count(*), count(*), count(*) FROM product_keys
"""

BY_QUERY["silver_apply_changes"] = SILVER_APPLY_CHANGES_SQL


SILVER_STAGING_LOG_SQL = f"""
WITH {_ACTIVE_FEED_LINES.strip()},
lines AS (SELECT l.* FROM feed_lines l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = l.feed),
cols AS (
  SELECT * FROM (VALUES
    ('crm_customer_silver_staging', ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
                                     'cst_create_date'], []::VARCHAR[]),
    ('erp_customers_silver_staging', ['cid', 'gender'], ['birthday', 'cid_no']),
    ('crm_sale_silver_staging', ['order_id', 'line_item_id', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
                                 'sls_quantity', 'sls_price', 'sls_sales', 'sls_op'], ['revenue']),
    ('products_silver_staging', ['product_id', 'product_key', 'product_name', 'category', 'product_line', 'unit_cost',
                                 'start_date'], []::VARCHAR[])
  ) t(staging_table_name, landed, appended)
)
SELECT s.staging_table_name, count(*) FILTER (WHERE NOT l.dropped) AS rows,
       list_concat(list_concat(list_concat(any_value(c.landed),
                   ['_rescued_data', 'ingest_timestamp', 'source_metadata', '_metadata_time']),
                   any_value(c.appended)), ['silver_processed_timestamp']) AS column_names
FROM silver_config s JOIN cols c ON c.staging_table_name = s.staging_table_name
JOIN lines l ON l.feed = split_part(s.source_bronze_table, '.', -1)
WHERE s.is_active GROUP BY s.staging_table_name
"""

BY_QUERY["silver_staging_log"] = SILVER_STAGING_LOG_SQL


_CFG_SALE = """
cfg_sale AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id, seq ORDER BY
        sls_prd_key DESC NULLS LAST, sls_cust_id DESC NULLS LAST, sls_order_dt DESC NULLS LAST, sls_ship_dt DESC NULLS LAST,
        sls_quantity DESC NULLS LAST, sls_price DESC NULLS LAST, sls_sales DESC NULLS LAST, sls_op DESC NULLS LAST,
        file_path DESC NULLS LAST, revenue DESC NULLS LAST) AS rn_seq
    FROM (
      SELECT l.sls_ord_num AS order_id, TRY_CAST(l.sls_line_item_id AS INTEGER) AS line_item_id, l.sls_prd_key,
             TRY_CAST(trim(l.sls_cust_id) AS INTEGER) AS sls_cust_id,
             TRY_CAST(try_strptime(l.sls_order_dt, '%Y-%m-%d') AS DATE) AS sls_order_dt, l.sls_ship_dt,
             TRY_CAST(l.sls_quantity AS INTEGER) AS sls_quantity, l.sls_price, TRY_CAST(l.sls_sales AS DECIMAL(10,2)) AS sls_sales,
             l.sls_op, l.file_path, TRY_CAST(l.sls_sales AS DECIMAL(10,2)) * 1.0 AS revenue, f.file_time AS seq
      FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales' WHERE l.sls_ord_num IS NOT NULL
    )
  ) WHERE rn_seq = 1
),
cfg_sale_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id ORDER BY seq DESC) AS rn FROM cfg_sale)
  WHERE rn = 1
)"""

GOLD_BUILD_TABLES_SQL = f"""
WITH {_CFG_CRM.strip()},
{_CFG_ERP.strip()},
{_cfg_scd2("cfg_crm", "cst_id", ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]).strip()},
{_cfg_scd2("cfg_erp", "cid", ["gender", "birthday", "cid_no"]).strip()},
{_CFG_SALE.strip()},
dim AS (
  SELECT c.cst_id AS customer_id, c.cst_firstname AS first_name, c.cst_lastname AS last_name
  FROM (SELECT * FROM cfg_crm_hist WHERE end_at IS NULL) c
  LEFT JOIN (SELECT * FROM cfg_erp_hist WHERE end_at IS NULL) e ON e.cid = c.cst_key
  WHERE c.cst_id IS NOT NULL
),
fact AS (SELECT s.* FROM cfg_sale_latest s JOIN dim d ON s.sls_cust_id = d.customer_id)
SELECT 'gold_dim_customers' AS target_gold_table, count(*) AS rows FROM dim
UNION ALL SELECT 'gold_fact_sales', count(*) FILTER (WHERE order_id IS NOT NULL) FROM fact
UNION ALL SELECT 'gold_enriched_sales', count(*) FILTER (WHERE coalesce(sls_sales > 0, false)) FROM fact
UNION ALL SELECT 'gold_sales_summary', count(*) FILTER (WHERE sls_order_dt >= DATE '2025-01-01') FROM cfg_sale_latest
UNION ALL SELECT 'gold_current_customers', count(*) FILTER (WHERE end_at IS NULL) FROM cfg_crm_hist
"""

BY_QUERY["gold_build_tables"] = GOLD_BUILD_TABLES_SQL


WAREHOUSE_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, 'dw.bronze.' || table_name AS table_name, rows_written AS rows FROM ({BRONZE_INGEST_FEEDS_SQL})
UNION ALL SELECT 'staging', staging_table_name, rows FROM ({SILVER_STAGING_LOG_SQL})
UNION ALL SELECT 'silver', target_silver_table, rows FROM ({SILVER_APPLY_CHANGES_SQL})
UNION ALL SELECT 'gold', target_gold_table, rows FROM ({GOLD_BUILD_TABLES_SQL})
"""

BY_QUERY["warehouse_refresh"] = WAREHOUSE_REFRESH_SQL


def _landed_before(sql: str, cutoff: str) -> str:
    """The same query over only the files landed before an instant."""
    for feed in ["crm_customer", "erp_customer", "sales", "products"]:
        sql = sql.replace(f"f.feed = '{feed}'", f"f.feed = '{feed}' AND f.landed_at < TIMESTAMPTZ '{cutoff}+00'")
    return sql


MATERIALIZED_VIEW_REFRESH_SQL = f"""
SELECT target_gold_table, DATE '2026-01-01' AS as_of, rows FROM ({_landed_before(GOLD_BUILD_TABLES_SQL, '2026-01-01 00:00:00')})
UNION ALL SELECT target_gold_table, NULL, rows FROM ({GOLD_BUILD_TABLES_SQL})
"""

BY_QUERY["materialized_view_refresh"] = MATERIALIZED_VIEW_REFRESH_SQL


_SALES_WITH_LANDING = SALES_CLEAN.strip().split("\n),\nsales_latest AS")[0].replace(
    "f.file_time AS sequence_time", "f.file_time AS sequence_time, f.landed_at") + "\n)"
_SALES_VALUES = ["product_key", "customer_id", "order_date", "ship_date", "quantity", "price", "amount", "op"]


def _snapshot(name: str, bound: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT mo.m, s.*, row_number() OVER (PARTITION BY mo.m, s.order_id, s.line_item_id
                                          ORDER BY s.sequence_time DESC, {_SALES_DESC}) AS rn
    FROM months mo JOIN sales_clean s ON s.landed_at < {bound}
  ) WHERE rn = 1
)"""


KEYED_TABLE_SINK_SQL = f"""
WITH {_SALES_WITH_LANDING},
months AS (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS m FROM landed_files WHERE feed = 'sales'),
{_snapshot("before_m", "mo.m").strip()},
{_snapshot("after_m", "mo.m + INTERVAL 1 MONTH").strip()},
batch AS (SELECT date_trunc('month', landed_at)::DATE AS m, order_id, line_item_id FROM sales_clean),
touched AS (SELECT DISTINCT m, order_id, line_item_id FROM batch),
cmp AS (
  SELECT t.m, b.rn IS NOT NULL AS in_before,
         ({" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _SALES_VALUES)}) AS same
  FROM touched t
  JOIN after_m a ON a.m = t.m AND a.order_id IS NOT DISTINCT FROM t.order_id AND a.line_item_id IS NOT DISTINCT FROM t.line_item_id
  LEFT JOIN before_m b ON b.m = t.m AND b.order_id IS NOT DISTINCT FROM t.order_id AND b.line_item_id IS NOT DISTINCT FROM t.line_item_id
)
SELECT c.m AS batch_month, (SELECT count(*) FROM batch x WHERE x.m = c.m) AS lines,
       count(*) FILTER (WHERE NOT in_before) AS inserted, count(*) FILTER (WHERE in_before AND NOT same) AS updated,
       count(*) FILTER (WHERE in_before AND same) AS unchanged
FROM cmp c GROUP BY c.m
"""


_LINE_VALUES = [c for c in _SALES_OTHER.split(", ") if c != "op"]

SALES_LINES_SCD2_DELETES_SQL = f"""
WITH {SALES_CLEAN.strip()},
kept AS (
  SELECT *, coalesce(upper(trim(op, ' ')) = 'D', false) AS gone FROM sales_clean
  QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id, sequence_time ORDER BY {_SALES_DESC}) = 1
),
flagged AS (
  SELECT *, NOT gone AND (coalesce(lag(gone) OVER w, true)
                          OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _LINE_VALUES)}) AS opens
  FROM kept WINDOW w AS (PARTITION BY order_id, line_item_id ORDER BY sequence_time)
),
events AS (
  SELECT *, lead(sequence_time) OVER (PARTITION BY order_id, line_item_id ORDER BY sequence_time) AS closed_at
  FROM flagged WHERE opens OR gone
)
SELECT order_id, line_item_id, {", ".join(_LINE_VALUES)}, sequence_time AS __START_AT, closed_at AS __END_AT
FROM events WHERE opens
"""

PRODUCT_HISTORY_BY_START_DATE_SQL = f"""
WITH dated AS (
  SELECT l.* EXCLUDE (start_date), {_f(_ISO, "l.start_date")} AS start_date, f.file_time
  FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
),
kept AS (
  SELECT * FROM dated WHERE start_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, start_date ORDER BY file_time DESC, product_key DESC NULLS LAST,
    product_name DESC NULLS LAST, category DESC NULLS LAST, product_line DESC NULLS LAST, unit_cost DESC NULLS LAST) = 1
),
versions AS (
  SELECT * FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY start_date)
  QUALIFY row_number() OVER w = 1 OR (product_key, product_name, category, product_line, unit_cost)
    IS DISTINCT FROM lag((product_key, product_name, category, product_line, unit_cost)) OVER w
)
SELECT product_id, product_key, product_name, category, product_line, unit_cost, start_date, start_date AS __START_AT,
       lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS __END_AT
FROM versions
"""

CUSTOMER_BIRTHDAY_LIST_SQL = f"""
WITH {CRM_CLEAN.strip()},
{_crm_history("").strip()},
{ERP_CLEAN.strip()}
SELECT e.cid, replace(e.cid, 'EX-', '') AS card_number, c.cst_id AS customer_id,
       c.cst_firstname || ' ' || c.cst_lastname AS full_name, strftime(e.birthday, '%Y-%m-%d') AS birthday_text,
       year(e.birthday) AS birth_year, month(e.birthday) AS birth_month, day(e.birthday) AS birth_day,
       2026 - year(e.birthday) AS age_years
FROM (SELECT * FROM erp_history WHERE __END_AT IS NULL) e
LEFT JOIN (SELECT * FROM crm_history WHERE __END_AT IS NULL) c ON e.cid = c.cst_key
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
monthly AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(amount) AS amount
  FROM fact WHERE order_date IS NOT NULL GROUP BY ALL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, cohort_size, count(*) AS customers,
       sum(amount) AS amount
FROM placed JOIN sizes USING (cohort_month) GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_CLEAN.strip()},
held AS (
  SELECT DISTINCT order_id, product_key FROM sales_latest
  WHERE order_id IS NOT NULL AND product_key IS NOT NULL AND NOT coalesce(upper(trim(op, ' ')) = 'D', false)
),
per AS (SELECT product_key, count(*) AS orders FROM held GROUP BY ALL),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_key < b.product_key GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN per a ON a.product_key = product_a JOIN per b ON b.product_key = product_b
"""

SALES_COST_MARGIN_BY_CATEGORY_SQL = f"""
WITH lines AS ({SALES_COST_AT_ORDER_DATE_SQL.replace("p.unit_cost,", "p.unit_cost, p.category,", 1)})
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS lines, count(margin) AS costed_lines,
       sum(margin) AS margin
FROM lines GROUP BY ALL
"""

BY_QUERY.update({
    "sales_lines_scd2_deletes": SALES_LINES_SCD2_DELETES_SQL,
    "product_history_by_start_date": PRODUCT_HISTORY_BY_START_DATE_SQL,
    "customer_birthday_list": CUSTOMER_BIRTHDAY_LIST_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "sales_cost_margin_by_category": SALES_COST_MARGIN_BY_CATEGORY_SQL,
})


# The sales target as it stood after each landing month, and the month that followed.
_MONTHLY_SALES = f"""
WITH {SALES_CLEAN.strip().replace("f.file_time AS sequence_time",
                                  "f.file_time AS sequence_time, CAST(date_trunc('month', f.landed_at) AS DATE) AS landed_month")},
months AS (SELECT m, lead(m) OVER (ORDER BY m) AS next_m
           FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS m FROM landed_files WHERE feed = 'sales')),
state AS (
  SELECT * EXCLUDE (rn, op, sequence_time, landed_month) FROM (
    SELECT m, next_m, s.*, row_number() OVER (PARTITION BY m, order_id, line_item_id
                                              ORDER BY sequence_time DESC, {_SALES_DESC}) AS rn
    FROM months JOIN sales_clean s ON s.landed_month <= m
  ) WHERE rn = 1 AND NOT coalesce(upper(trim(op, ' ')) = 'D', false)
)"""

_SALES_VALUES = ["product_key", "customer_id", "order_date", "ship_date", "quantity", "price", "amount"]

CHANGE_FEED_LOG_SQL = _MONTHLY_SALES + f"""
SELECT coalesce(a.m, b.next_m) AS batch_month, coalesce(a.order_id, b.order_id) AS order_id,
       coalesce(a.line_item_id, b.line_item_id) AS line_item_id,
       CASE WHEN b.m IS NULL THEN 'insert' WHEN a.m IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       {", ".join(f"CASE WHEN a.m IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _SALES_VALUES)}
FROM state a FULL JOIN (SELECT * FROM state WHERE next_m IS NOT NULL) b
  ON b.next_m = a.m AND a.order_id IS NOT DISTINCT FROM b.order_id AND a.line_item_id IS NOT DISTINCT FROM b.line_item_id
WHERE a.m IS NULL OR b.m IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _SALES_VALUES)}
"""

REVENUE_RESTATEMENTS_SQL = _MONTHLY_SALES + """,
known AS (SELECT m, next_m, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
                 coalesce(sum(amount), 0) AS amount
          FROM state GROUP BY ALL),
compared AS (
  SELECT coalesce(a.order_month, b.order_month) AS order_month, coalesce(a.m, b.next_m) AS known_month,
         coalesce(a.lines, 0) AS lines, coalesce(a.amount, 0) AS amount,
         coalesce(a.lines, 0) - coalesce(b.lines, 0) AS lines_change, coalesce(a.amount, 0) - coalesce(b.amount, 0) AS amount_change
  FROM known a FULL JOIN (SELECT * FROM known WHERE next_m IS NOT NULL) b
    ON b.next_m = a.m AND a.order_month IS NOT DISTINCT FROM b.order_month)
SELECT * FROM compared WHERE lines_change <> 0 OR amount_change <> 0
"""

BY_QUERY.update({})


def _with_source(sql: str) -> str:
    """The cleansing and history steps of a feed with each line's file, the least path among equal lines."""
    for old, new in [("f.file_time AS seq\n", "f.file_time AS seq, l.file_path AS source\n"),
                     ("birthday, gender, seq FROM (", "birthday, gender, seq, source FROM ("),
                     (f"ORDER BY {_CRM_DESC})", f"ORDER BY {_CRM_DESC}, source)"),
                     ("gender DESC NULLS LAST)", "gender DESC NULLS LAST, source)"),
                     ("f.file_time AS sequence_time", "f.file_time AS sequence_time, l.file_path AS source"),
                     (f"ORDER BY sequence_time DESC, {_SALES_DESC})", f"ORDER BY sequence_time DESC, {_SALES_DESC}, source)"),
                     ("seq AS __START_AT", "source, seq AS __START_AT")]:
        sql = sql.replace(old, new)
    return sql.strip()


GOLD_ROW_SOURCES_SQL = f"""
WITH {_with_source(CRM_CLEAN)},
{_with_source(_crm_history("WHERE cst_id IS NOT NULL"))},
{_with_source(ERP_CLEAN)},
{_with_source(SALES_CLEAN)}
SELECT s.order_id AS sale_id, s.line_item_id, s.source AS sales_file, c.source AS crm_file, e.source AS erp_file
FROM sales_latest s
JOIN crm_history c ON s.customer_id = c.cst_id AND c.__END_AT IS NULL
LEFT JOIN (SELECT * FROM erp_history WHERE __END_AT IS NULL) e ON e.cid = c.cst_key
WHERE s.order_id IS NOT NULL
"""

BY_QUERY["gold_row_sources"] = GOLD_ROW_SOURCES_SQL

# Members of the sales star without their surrogate keys, which any numbering that keeps its promises may give.
STAR_MEMBERS_SQL = f"""
WITH {SALES_CLEAN.strip()},
named AS (
  SELECT 'customer' AS dimension, CAST({_f(_INT, "trim(l.sls_cust_id, ' ')")} AS VARCHAR) AS natural_key, f.landed_at, false AS described
  FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales'
  UNION ALL
  SELECT 'product', l.sls_prd_key, f.landed_at, false
  FROM sales_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'sales'
  UNION ALL
  SELECT 'customer', CAST({_f(_INT, "trim(l.cst_id, ' ')")} AS VARCHAR) AS id, f.landed_at, true
  FROM crm_customer_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'crm_customer'
  WHERE {_f(_INT, "trim(l.cst_id, ' ')")} IS NOT NULL
  UNION ALL
  SELECT 'product', l.product_key, f.landed_at, true
  FROM product_feed l JOIN landed_files f ON l.file_path = f.file_path AND f.feed = 'products'
  WHERE l.product_key IS NOT NULL
),
members AS (
  SELECT dimension, natural_key, CAST(date_trunc('month', min(landed_at)) AS DATE) AS member_since,
         CAST(date_trunc('month', min(landed_at) FILTER (described)) AS DATE) AS described_since
  FROM named GROUP BY dimension, natural_key
),
fact AS (SELECT * FROM sales_latest WHERE coalesce(upper(trim(op, ' ')) = 'D', false) = false),
counted AS (
  SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS fact_lines FROM fact GROUP BY customer_id
  UNION ALL
  SELECT 'product', product_key, count(*) FROM fact GROUP BY product_key
)
SELECT m.dimension, m.natural_key, m.member_since, m.described_since, coalesce(c.fact_lines, 0) AS fact_lines
FROM members m LEFT JOIN counted c ON m.dimension = c.dimension AND m.natural_key IS NOT DISTINCT FROM c.natural_key
"""

_KEPT_SALES = SALES_CLEAN.strip().replace("sales_clean", "kept_clean").replace("sales_latest", "kept_latest").replace(
    "f.feed = 'sales'", "f.feed = 'sales' AND NOT (f.landed_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND f.landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')")
_LINE_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _SALES_OTHER.split(", ") if c != "op")

WITHDRAWN_SALES_SQL = f"""
WITH {SALES_CLEAN.strip()},
{_KEPT_SALES},
before AS (SELECT *, true AS there FROM sales_latest WHERE coalesce(upper(trim(op, ' ')) = 'D', false) = false),
after AS (SELECT *, true AS there FROM kept_latest WHERE coalesce(upper(trim(op, ' ')) = 'D', false) = false)
SELECT coalesce(b.order_id, a.order_id) AS order_id, coalesce(b.line_item_id, a.line_item_id) AS line_item_id,
       CASE WHEN a.there IS NULL THEN 'removed' WHEN b.there IS NULL THEN 'restored' ELSE 'reverted' END AS effect,
       b.amount AS amount_before, a.amount AS amount_after, b.quantity AS quantity_before, a.quantity AS quantity_after
FROM before b FULL JOIN after a ON coalesce(b.order_id, '') = coalesce(a.order_id, '') AND (b.order_id IS NULL) = (a.order_id IS NULL)
  AND coalesce(b.line_item_id, 0) = coalesce(a.line_item_id, 0) AND (b.line_item_id IS NULL) = (a.line_item_id IS NULL)
WHERE a.there IS NULL OR b.there IS NULL OR {_LINE_DIFFERS}
"""
BY_QUERY["withdraw_bad_delivery"] = WITHDRAWN_SALES_SQL
