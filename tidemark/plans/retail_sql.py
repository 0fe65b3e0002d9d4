"""Reference SQL (DuckDB dialect) for the retail and keyed jobs.

Each constant states, over the raw tables registered as views under their own
names, what one job returns.  The test suite runs them with DuckDB and compares
the results with the Spark jobs; they are not used by the jobs themselves.
"""

# Valid transactions: distinct (file_name, line_no), final CR removed, trailing
# empty fields dropped, at least six fields, strict numbers.
VALID_TRANSACTIONS_CTE = r"""
WITH txn_distinct AS (
  SELECT file_name, line_no, any_value(line) AS line FROM txn_lines GROUP BY file_name, line_no
), txn_body AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM txn_distinct
), txn_fields AS (
  SELECT *, string_split(regexp_replace(body, '#+$', ''), '#') AS f FROM txn_body
), txn_parsed AS (
  SELECT file_name, line_no, line, body, len(f) AS n, f[1] AS txn_date, f[2] AS txn_time,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[6] AS DECIMAL(18,4)) END AS amount
  FROM txn_fields
), txn_checked AS (
  SELECT *, CASE WHEN body = '' THEN 'blank' WHEN n < 6 THEN 'short'
    WHEN customer_id IS NULL THEN 'customer_id' WHEN product_id IS NULL THEN 'product_id'
    WHEN quantity IS NULL THEN 'quantity' WHEN amount IS NULL THEN 'amount' END AS reason
  FROM txn_parsed
), valid AS (
  SELECT file_name, line_no, txn_date, txn_time, customer_id, product_id, quantity, amount
  FROM txn_checked WHERE reason IS NULL
), discounted AS (
  SELECT file_name, line_no, txn_date, txn_time, customer_id, product_id, quantity,
    CASE WHEN product_id = 25 AND quantity >= 2 THEN CAST(round(amount * 0.95, 4) AS DECIMAL(18,4)) ELSE amount END AS amount,
    (product_id = 25 AND quantity >= 2) AS discounted, amount AS original_amount
  FROM valid
), promoted AS (
  SELECT file_name, line_no, txn_date, txn_time, customer_id, product_id, quantity, amount, discounted,
    false AS is_bonus, original_amount FROM discounted
  UNION ALL
  SELECT file_name, line_no, txn_date, txn_time, customer_id, 70, 1, CAST(0 AS DECIMAL(18,4)), false, true,
    CAST(0 AS DECIMAL(18,4)) FROM discounted WHERE product_id = 81 AND quantity >= 5
), prod_distinct AS (
  SELECT file_name, line_no, any_value(line) AS line FROM product_lines GROUP BY file_name, line_no
), prod_fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '#+$', ''), '#') AS f
  FROM prod_distinct
), prod_parsed AS (
  SELECT file_name, line_no, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
    f[2] AS name,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DECIMAL(18,4)) END AS total_value,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS items_num
  FROM prod_fields
), product_valid AS (
  SELECT file_name, line_no, product_id, name, total_value, items_num FROM prod_parsed
  WHERE n >= 4 AND product_id IS NOT NULL AND total_value IS NOT NULL AND items_num IS NOT NULL
), catalogue AS (
  SELECT product_id, arg_max(name, (file_name, line_no)) AS name,
    arg_max(total_value, (file_name, line_no)) AS total_value,
    arg_max(items_num, (file_name, line_no)) AS items_num, count(*) AS lines_seen
  FROM product_valid GROUP BY product_id
), revenue AS (
  SELECT product_id, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue, count(*) AS txn_count FROM valid GROUP BY product_id
), spend AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount FROM promoted GROUP BY customer_id
)
"""

SCAN_TRANSACTIONS_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM valid"

SCAN_PRODUCTS_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM product_valid"

PROMO_ELIGIBLE_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, customer_id, product_id, quantity,
  (product_id = 25 AND quantity >= 2) AS discount_eligible, (product_id = 81 AND quantity >= 5) AS bonus_eligible
FROM valid"""

APPLY_DISCOUNT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, txn_date, txn_time, customer_id, product_id, quantity, amount, discounted FROM discounted"""

ADD_BONUS_ITEMS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, txn_date, txn_time, customer_id, product_id, quantity, amount, discounted, is_bonus
FROM promoted"""

COUNT_ROWS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT count(*) AS promoted_rows, CAST(coalesce(sum(CAST(is_bonus AS BIGINT)), 0) AS BIGINT) AS bonus_rows FROM promoted"""

COUNT_BY_KEY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, count(*) AS txn_count FROM promoted GROUP BY customer_id"""

FOLD_SUM_BY_KEY_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM spend"

MOST_ACTIVE_CUSTOMER_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, count(*) AS txn_count FROM promoted GROUP BY customer_id
ORDER BY txn_count DESC, customer_id LIMIT 1"""

TOP_SPENDING_CUSTOMER_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, total_amount FROM spend ORDER BY total_amount DESC, customer_id LIMIT 1"""

TOP_SPENDERS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS position,
  customer_id, total_amount FROM spend ORDER BY total_amount DESC, customer_id LIMIT 10"""

SUM_BY_KEY_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM revenue"

JOIN_REVENUE_PRODUCTS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT r.product_id, r.revenue, c.name, c.total_value, c.items_num
FROM revenue r JOIN catalogue c USING (product_id)"""

SORT_BY_NAME_SQL = VALID_TRANSACTIONS_CTE + """
SELECT row_number() OVER (ORDER BY c.name, r.product_id) AS position, r.product_id, c.name, r.revenue
FROM revenue r JOIN catalogue c USING (product_id)"""

PRODUCT_REVENUE_REPORT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY c.name, r.product_id) AS INTEGER) AS position,
  r.product_id, c.name, r.revenue, c.total_value, c.items_num
FROM revenue r JOIN catalogue c USING (product_id)
ORDER BY position LIMIT 10"""

UNSOLD_PRODUCTS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT product_id, name, total_value, items_num FROM catalogue
WHERE product_id NOT IN (SELECT product_id FROM valid WHERE txn_date = '2026-03-05')"""

UNSOLD_PRODUCTS_BY_DAY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT d.txn_date AS day, c.product_id, c.name
FROM (SELECT DISTINCT txn_date FROM valid) d, catalogue c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.txn_date = d.txn_date AND v.product_id = c.product_id)"""

DAILY_REVENUE_BY_PRODUCT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT txn_date, product_id, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(*) AS txn_count
FROM valid GROUP BY txn_date, product_id"""

CUSTOMER_TXN_STATS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount,
  CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount, min(amount) AS min_amount, max(amount) AS max_amount,
  stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount, count(DISTINCT product_id) AS distinct_products,
  min(txn_date) AS first_date, max(txn_date) AS last_date
FROM valid GROUP BY customer_id"""

PROMO_UPTAKE_BY_DAY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT txn_date, CAST(sum(CAST(discounted AS BIGINT)) AS BIGINT) AS discounted_rows,
  CAST(coalesce(sum(CASE WHEN discounted THEN original_amount - amount END), 0) AS DECIMAL(38,4)) AS discount_given,
  CAST(sum(CAST(is_bonus AS BIGINT)) AS BIGINT) AS bonus_rows,
  count(DISTINCT CASE WHEN discounted OR is_bonus THEN customer_id END) AS promo_customers
FROM promoted GROUP BY txn_date"""

BONUS_ITEMS_BY_CUSTOMER_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, CAST(sum(CAST(is_bonus AS BIGINT)) AS BIGINT) AS bonus_items,
  CAST(coalesce(sum(CASE WHEN NOT is_bonus AND product_id = 81 AND quantity >= 5 THEN quantity END), 0) AS BIGINT)
    AS qualifying_units
FROM promoted GROUP BY customer_id HAVING sum(CAST(is_bonus AS BIGINT)) > 0"""

PRODUCT_CONFLICTS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT product_id, count(*) AS line_count, count(DISTINCT name) AS distinct_names,
  array_to_string(list_sort(list_distinct(list(name))), ' | ') AS names,
  arg_max(name, (file_name, line_no)) AS chosen_name
FROM product_valid GROUP BY product_id HAVING count(*) >= 2"""

LATE_TXN_LINES_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, regexp_extract(file_name, 'txn/([^/]*)/', 1) AS file_date, txn_date, customer_id, amount
FROM valid WHERE txn_date <> regexp_extract(file_name, 'txn/([^/]*)/', 1)"""

TXN_QUARANTINE_REPORT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, reason, count(*) AS bad_lines, min(line_no) AS first_line_no
FROM txn_checked WHERE reason IS NOT NULL GROUP BY file_name, reason"""

MAP_SQUARE_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, quantity, CAST(quantity AS BIGINT) * quantity AS quantity_squared FROM valid"""

SUM_OF_SQUARES_SQL = VALID_TRANSACTIONS_CTE + """
SELECT CAST(sum(CAST(quantity AS BIGINT) * quantity) AS DECIMAL(38,0)) AS sum_of_squares FROM valid"""

FILTER_EVEN_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM valid WHERE quantity % 2 = 0"

KEY_BY_SQL = VALID_TRANSACTIONS_CTE + "SELECT customer_id AS key, * FROM valid"

MAP_VALUES_SQL = VALID_TRANSACTIONS_CTE + "SELECT file_name, line_no, customer_id AS key, amount AS value FROM valid"

REPLICATE_ROWS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT product_id, CAST(copy AS INTEGER) AS copy, name FROM catalogue, range(1, 4) t(copy)"""

COLLECT_DOUBLED_BY_KEY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, list_sort(list(CAST(quantity AS BIGINT) * 2)) AS doubled_quantities FROM valid GROUP BY customer_id"""

GROUP_BY_KEY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT customer_id, list_sort(list(product_id)) AS product_ids FROM valid GROUP BY customer_id"""

HASH_PARTITION_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, line_no, customer_id, CAST(((customer_id % 4) + 4) % 4 AS INTEGER) AS partition_id FROM valid"""

PARTITION_PROFILE_SQL = VALID_TRANSACTIONS_CTE + """
, placed AS (SELECT customer_id, CAST(((customer_id % 4) + 4) % 4 AS INTEGER) AS partition_id FROM valid)
SELECT CAST(p.id AS INTEGER) AS partition_id, count(customer_id) AS row_count,
  count(DISTINCT customer_id) AS distinct_keys, min(customer_id) AS min_key, max(customer_id) AS max_key,
  CASE WHEN (SELECT count(*) FROM placed) = 0 THEN 0.0
    ELSE count(customer_id) / (SELECT count(*) FROM placed) END AS share
FROM range(4) p(id) LEFT JOIN placed ON placed.partition_id = p.id GROUP BY p.id"""

CATALOGUE_LOAD_SQL = VALID_TRANSACTIONS_CTE + "SELECT * FROM catalogue"

TXN_DAILY_LOAD_SQL = SCAN_TRANSACTIONS_SQL

APPROX_DISTINCT_CUSTOMERS_BY_DAY_EXACT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT txn_date, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers, count(*) AS txn_count
FROM valid GROUP BY txn_date"""

STORE_DAILY_SUMMARY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT file_name, regexp_extract(file_name, 'txn/([^/]*)/', 1) AS file_date, count(*) AS lines,
  CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines,
  CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS bad_lines,
  CAST(coalesce(sum(CASE WHEN reason IS NULL THEN amount END), 0) AS DECIMAL(38,4)) AS revenue,
  count(DISTINCT CASE WHEN reason IS NULL THEN customer_id END) AS customers
FROM txn_checked GROUP BY file_name"""

RETURNS_BY_PRODUCT_SQL = VALID_TRANSACTIONS_CTE + """
SELECT product_id, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS returned_units,
  CAST(sum(amount) AS DECIMAL(38,4)) AS return_amount
FROM valid WHERE quantity < 0 GROUP BY product_id"""

CATALOGUE_HISTORY_SQL = VALID_TRANSACTIONS_CTE + """
SELECT product_id, row_number() OVER w AS version, file_name, line_no, name, total_value, items_num,
  row_number() OVER w = 1 OR name <> lag(name) OVER w OR total_value <> lag(total_value) OVER w
    OR items_num <> lag(items_num) OVER w AS changed,
  row_number() OVER w = count(*) OVER (PARTITION BY product_id) AS is_current
FROM product_valid WINDOW w AS (PARTITION BY product_id ORDER BY file_name, line_no)
"""

CUSTOMER_VALUE_SCORES_SQL = VALID_TRANSACTIONS_CTE + """
, customers AS (
  SELECT customer_id, max(txn_date) AS last_date, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount
  FROM valid GROUP BY customer_id
)
SELECT customer_id, last_date, txn_count, total_amount,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM customers
"""

BASKETS_CTE = VALID_TRANSACTIONS_CTE + """, bought AS (
  SELECT * FROM valid WHERE quantity > 0
), items AS (
  SELECT DISTINCT file_name, customer_id, product_id FROM bought
), together AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets,
    CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER) AS position
  FROM items a JOIN items b USING (file_name, customer_id) WHERE a.product_id <> b.product_id GROUP BY a.product_id, b.product_id
  QUALIFY position <= 10
)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = BASKETS_CTE + """
SELECT product_id, position, other_product_id, baskets,
  baskets / (SELECT count(*) FROM items i WHERE i.product_id = t.product_id) AS share
FROM together t"""

CUSTOMER_OFFERS_SQL = BASKETS_CTE + """, owned AS (
  SELECT DISTINCT customer_id, product_id FROM bought
), scores AS (
  SELECT customer_id, other_product_id AS product_id, CAST(sum(baskets) AS BIGINT) AS score
  FROM owned JOIN together USING (product_id) GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
  product_id, name, score
FROM scores s JOIN catalogue USING (product_id)
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer_id = s.customer_id AND o.product_id = s.product_id)
QUALIFY position <= 10"""

MATCHED_RETURNS_SQL = VALID_TRANSACTIONS_CTE + """, ordered AS (
  SELECT *, row_number() OVER (ORDER BY txn_date, txn_time, file_name, line_no) AS place FROM valid
)
SELECT r.file_name, r.line_no, r.customer_id, r.product_id, r.txn_date, r.quantity, r.amount,
  p.file_name, p.line_no, p.txn_date, p.quantity, p.amount
FROM ordered r LEFT JOIN ordered p
  ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.quantity > 0 AND p.place < r.place
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.place ORDER BY p.place DESC NULLS LAST) = 1"""

SALES_SUBTOTALS_SQL = VALID_TRANSACTIONS_CTE + """
SELECT regexp_extract(file_name, '[^/]*$') AS store, txn_date, product_id, CAST(sum(amount) AS DECIMAL(38,4)) AS amount,
  sum(quantity) AS units, count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM valid GROUP BY CUBE (store, txn_date, product_id)"""
