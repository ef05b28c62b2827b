"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant is a complete, independent statement of what one job
returns, reading views named after the raw tables (``raw_orders``, ...).
The test suite runs them in DuckDB and compares their rows with the Spark
jobs, so every cleaning rule and report definition is stated twice, by
two engines that share no code.

``STAR`` defines the cleaned tables and the star schema as CTEs; report
statements build on it.
"""

from __future__ import annotations

from starmart.schemas import ALL_RAW_TABLES, RAW_COLUMNS

_SPACE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_SPACE}, '', 'g')"


def _ts(x: str) -> str:
    t = _trim(x)
    pat = (
        r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?"
        r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})([.][0-9]+)?)?)?$"
    )

    def g(i: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({t}, '{pat}', {i}), ''), '{default}')"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(1, '0')}::INT, {g(2, '1')}::INT, {g(3, '1')}::INT, "
        f"{g(4, '0')}::INT, {g(5, '0')}::INT, {g(6, '0')}::INT) || left({g(7, '')}, 7)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pat}') AND NOT starts_with({t}, '0000') "
        f"THEN try_cast({text} AS TIMESTAMP) END)"
    )


def _num(x: str) -> str:
    t = _trim(x)
    pat = r"[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
    return f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN try_cast({t} AS DOUBLE) END)"


def _int(x: str) -> str:
    t = _trim(x)
    pat = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
    whole = f"regexp_extract({t}, '^([+-]?)([0-9]*)', 2)"
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN "
        f"try_cast(CASE WHEN {whole} = '' THEN '0' ELSE {sign} || {whole} END AS INTEGER) END)"
    )


def _sum(x: str) -> str:
    return f"sum(try_cast({x} AS DECIMAL(38,10)))::DOUBLE"


def _round2(x: str) -> str:
    return f"round(try_cast(try_cast({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def _round1(x: str) -> str:
    return f"round(try_cast(try_cast({x} AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE"


STAR = f"""
WITH clean_orders AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders
  WHERE {_ts('order_purchase_timestamp')} IS NOT NULL
),
clean_order_items AS (
  SELECT order_id, {_int('order_item_id')} AS order_item_id, product_id, seller_id, shipping_limit_date,
         {_num('price')} AS price, {_num('freight_value')} AS freight_value
  FROM raw_order_items
  WHERE {_num('price')} > 0
),
clean_payments AS (
  SELECT order_id, payment_sequential, payment_type,
         try_cast(payment_installments AS INTEGER) AS payment_installments,
         try_cast(payment_value AS DOUBLE) AS payment_value
  FROM raw_payments
  WHERE regexp_full_match(coalesce(payment_installments, ''), '[0-9]+')
    AND regexp_full_match(coalesce(payment_value, ''), '[0-9.]+')
),
clean_reviews AS (
  SELECT review_id, order_id, review_score::INTEGER AS review_score, review_comment_title,
         review_comment_message, review_creation_date, review_answer_timestamp
  FROM raw_reviews
  WHERE review_score IN ('1', '2', '3', '4', '5')
),
clean_products AS (
  SELECT product_id, product_category_name, product_name_length, product_description_length,
         {_int('product_photos_qty')} AS product_photos_qty,
         {_num('product_weight_g')} AS product_weight_g,
         {_num('product_length_cm')} AS product_length_cm,
         {_num('product_height_cm')} AS product_height_cm,
         {_num('product_width_cm')} AS product_width_cm
  FROM raw_products
),
payments_per_order AS (
  SELECT order_id,
         {_sum('payment_value')} AS total_payment_value,
         first(payment_type ORDER BY {_int('payment_sequential')} ASC NULLS LAST, payment_type ASC)
           AS payment_type,
         sum(payment_installments)::BIGINT AS total_installments
  FROM clean_payments GROUP BY order_id
),
reviews_per_order AS (
  SELECT order_id, avg(review_score)::DOUBLE AS review_score FROM clean_reviews GROUP BY order_id
),
dim_customer AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id ASC NULLS LAST,
             customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
             customer_state ASC NULLS LAST) AS rn
    FROM raw_customers) WHERE rn = 1
),
dim_seller AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
  FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix ASC NULLS LAST,
             seller_city ASC NULLS LAST, seller_state ASC NULLS LAST) AS rn
    FROM raw_sellers) WHERE rn = 1
),
dim_product AS (
  SELECT product_id, product_category_pt, product_category_en, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm, product_photos_qty
  FROM (
    SELECT p.product_id, p.product_category_name AS product_category_pt,
           t.product_category_name_english AS product_category_en, p.product_weight_g, p.product_length_cm,
           p.product_height_cm, p.product_width_cm, p.product_photos_qty,
           row_number() OVER (PARTITION BY p.product_id ORDER BY p.product_category_name ASC NULLS LAST,
             t.product_category_name_english ASC NULLS LAST, p.product_weight_g ASC NULLS LAST,
             p.product_length_cm ASC NULLS LAST, p.product_height_cm ASC NULLS LAST,
             p.product_width_cm ASC NULLS LAST, p.product_photos_qty ASC NULLS LAST) AS rn
    FROM clean_products p
    LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name)
  WHERE rn = 1
),
dim_date AS (
  SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_id, d AS full_date,
         year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
         quarter(d)::INTEGER AS quarter, (dayofweek(d) + 1)::INTEGER AS weekday,
         weekofyear(d)::INTEGER AS week_of_year
  FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS d FROM clean_orders)
),
fact_orders AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
         (year(o.order_purchase_timestamp) * 10000 + month(o.order_purchase_timestamp) * 100
           + day(o.order_purchase_timestamp))::INTEGER AS date_id,
         o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, i.price, i.freight_value, i.price + i.freight_value AS total_value,
         p.payment_type, p.total_payment_value, p.total_installments, r.review_score,
         date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE)::INTEGER
           AS delivery_days,
         year(o.order_purchase_timestamp)::INTEGER AS year, month(o.order_purchase_timestamp)::INTEGER AS month
  FROM clean_order_items i
  JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN payments_per_order p ON i.order_id = p.order_id
  LEFT JOIN reviews_per_order r ON i.order_id = r.order_id
),
delivered AS (SELECT * FROM fact_orders WHERE order_status = 'delivered')
"""

CLEAN_ORDERS_SQL = STAR + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = STAR + "SELECT * FROM clean_order_items"
CLEAN_PAYMENTS_SQL = STAR + "SELECT * FROM clean_payments"
CLEAN_REVIEWS_SQL = STAR + "SELECT * FROM clean_reviews"
CLEAN_PRODUCTS_SQL = STAR + "SELECT * FROM clean_products"
PAYMENTS_PER_ORDER_SQL = STAR + "SELECT * FROM payments_per_order"
REVIEWS_PER_ORDER_SQL = STAR + "SELECT * FROM reviews_per_order"
DIM_CUSTOMER_SQL = STAR + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = STAR + "SELECT * FROM dim_product"
DIM_SELLER_SQL = STAR + "SELECT * FROM dim_seller"
DIM_DATE_SQL = STAR + "SELECT * FROM dim_date"
FACT_ORDERS_SQL = STAR + "SELECT * FROM fact_orders"

_STATE_AGG = f"""
  SELECT c.customer_state, {_sum('f.total_value')} AS total_revenue,
         count(DISTINCT f.order_id) AS order_count, count(DISTINCT f.customer_id) AS customer_count,
         {_sum('f.total_value')} / count(f.total_value) AS avg_order_value,
         {_sum('f.review_score')} / count(f.review_score) AS avg_review_score
  FROM {{rows}} f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.customer_state
"""

REVENUE_BY_STATE_SQL = STAR + f"""
SELECT * FROM ({_STATE_AGG.format(rows='delivered')})
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10
"""

REVENUE_BY_STATE_ORDERS_SQL = STAR + f"""
SELECT customer_state, total_revenue, order_count, avg_order_value, avg_review_score
FROM ({_STATE_AGG.format(rows='delivered')})
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10
"""

REVENUE_BY_STATE_ALL_STATUSES_SQL = STAR + f"""
SELECT customer_state, total_revenue, order_count, avg_order_value, avg_review_score
FROM ({_STATE_AGG.format(rows='fact_orders')})
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10
"""

REVENUE_BY_STATE_ROUNDED_SQL = STAR + f"""
SELECT customer_state, order_count AS orders, customer_count AS customers,
       {_round2('total_revenue')} AS revenue, {_round2('avg_order_value')} AS avg_order_value,
       {_round2('avg_review_score')} AS avg_review_score
FROM ({_STATE_AGG.format(rows='delivered')})
ORDER BY revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10
"""

TOP_CATEGORY_PER_STATE_SQL = STAR + f"""
SELECT customer_state, product_category_en, category_revenue FROM (
  SELECT c.customer_state, p.product_category_en, {_sum('f.total_value')} AS category_revenue,
         row_number() OVER (PARTITION BY c.customer_state
                            ORDER BY {_sum('f.total_value')} DESC NULLS LAST, p.product_category_en) AS rn
  FROM delivered f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.product_category_en IS NOT NULL
  GROUP BY c.customer_state, p.product_category_en)
WHERE rn = 1
ORDER BY category_revenue DESC NULLS LAST, customer_state
"""

MONTHLY_REVENUE_GROWTH_SQL = STAR + f"""
SELECT year, month, monthly_revenue, previous_month_revenue,
       CASE WHEN previous_month_revenue IS NULL OR previous_month_revenue = 0 THEN NULL
            ELSE {_round2('(monthly_revenue - previous_month_revenue) / previous_month_revenue * 100')} END
         AS growth_pct
FROM (
  SELECT year, month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY year, month) AS previous_month_revenue
  FROM (SELECT d.year, d.month, {_sum('f.total_value')} AS monthly_revenue
        FROM delivered f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year, d.month))
ORDER BY year, month
"""


def _segments(key_rows: str) -> str:
    return f"""
SELECT customer_segment, count(*) AS customer_count, {_sum('total_spend')} AS segment_revenue,
       {_sum('total_spend')} / count(total_spend) AS avg_customer_value,
       avg(order_count)::DOUBLE AS avg_orders_per_customer
FROM (
  SELECT k, total_spend, order_count,
         CASE WHEN spend_exact > 2000 THEN 'VIP' WHEN spend_exact > 500 THEN 'Premium'
              WHEN spend_exact > 100 THEN 'Regular' ELSE 'Casual' END AS customer_segment
  FROM (SELECT k, sum(try_cast(total_value AS DECIMAL(38,10))) AS spend_exact,
               {_sum('total_value')} AS total_spend, count(DISTINCT order_id) AS order_count
        FROM ({key_rows}) WHERE k IS NOT NULL GROUP BY k))
GROUP BY customer_segment
ORDER BY segment_revenue DESC NULLS LAST, customer_segment
"""


CUSTOMER_SEGMENTS_SQL = STAR + _segments("SELECT customer_id AS k, order_id, total_value FROM delivered")
CUSTOMER_SEGMENTS_UNIQUE_CUSTOMERS_SQL = STAR + _segments(
    "SELECT c.customer_unique_id AS k, f.order_id, f.total_value FROM delivered f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id"
)

SELLER_SCORECARD_SQL = STAR + f"""
SELECT seller_id, seller_state, total_revenue, order_count, avg_review_score, avg_delivery_days, revenue_rank
FROM (
  SELECT f.seller_id, s.seller_state, {_sum('f.total_value')} AS total_revenue,
         count(DISTINCT f.order_id) AS order_count,
         {_round2(_sum('f.review_score') + ' / count(f.review_score)')} AS avg_review_score,
         {_round1('avg(f.delivery_days)')} AS avg_delivery_days,
         rank() OVER (ORDER BY sum(try_cast(f.total_value AS DECIMAL(38,10))) DESC NULLS LAST)::INTEGER
           AS revenue_rank
  FROM delivered f JOIN dim_seller s ON f.seller_id = s.seller_id
  WHERE f.review_score IS NOT NULL
  GROUP BY f.seller_id, s.seller_state)
WHERE order_count >= 100
ORDER BY revenue_rank, seller_id
LIMIT 20
"""


def _cohorts(key_rows: str, n: str = "customer_count") -> str:
    return f"""
SELECT cohort_month, cohort_size, months_since_first_order, {n},
       {_round2(n + ' * 100.0 / cohort_size')} AS retention_rate_pct
FROM (
  SELECT cohort_month, months_since_first_order, {n},
         max(CASE WHEN months_since_first_order = 0 THEN {n} END)
           OVER (PARTITION BY cohort_month) AS cohort_size
  FROM (
    SELECT make_timestamp(first_year, first_month, 1, 0, 0, 0) AS cohort_month,
           ((year(ts) - first_year) * 12 + month(ts) - first_month)::INTEGER AS months_since_first_order,
           count(DISTINCT k) AS {n}
    FROM (SELECT k, ts, year(min(ts) OVER (PARTITION BY k)) AS first_year,
                 month(min(ts) OVER (PARTITION BY k)) AS first_month
          FROM ({key_rows}) WHERE k IS NOT NULL)
    GROUP BY ALL))
ORDER BY cohort_month, months_since_first_order
"""


COHORT_RETENTION_SQL = STAR + _cohorts("SELECT customer_id AS k, order_purchase_timestamp AS ts FROM delivered")
COHORT_RETENTION_UNIQUE_CUSTOMERS_SQL = STAR + _cohorts(
    "SELECT c.customer_unique_id AS k, f.order_purchase_timestamp AS ts FROM delivered f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id"
)

SELLER_COHORT_ACTIVITY_SQL = STAR + _cohorts(
    "SELECT seller_id AS k, order_purchase_timestamp AS ts FROM delivered", "seller_count"
)

STATE_DELIVERY_SLA_SQL = STAR + f"""
SELECT customer_state, year, month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE on_time) AS on_time_orders,
       {_round2('count(*) FILTER (WHERE on_time) * 100.0 / count(*)')} AS on_time_pct
FROM (SELECT DISTINCT f.order_id, c.customer_state, f.year, f.month,
             f.order_delivered_customer_date <= f.order_estimated_delivery_date AS on_time
      FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id
      WHERE f.order_delivered_customer_date IS NOT NULL AND f.order_estimated_delivery_date IS NOT NULL)
GROUP BY customer_state, year, month
ORDER BY customer_state NULLS LAST, year, month
"""

STATE_MONTHLY_REVENUE_SQL = STAR + f"""
SELECT c.customer_state, f.year, f.month, {_sum('f.total_value')} AS revenue,
       count(DISTINCT f.order_id) AS order_count, count(*) AS item_rows
FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_state, f.year, f.month
ORDER BY customer_state NULLS LAST, year, month
"""

CATEGORY_MONTHLY_GROWTH_SQL = STAR + f"""
SELECT product_category_en, year, month, revenue, previous_revenue,
       CASE WHEN previous_revenue IS NULL OR previous_revenue = 0 OR revenue IS NULL THEN NULL
            ELSE {_round2('(revenue - previous_revenue) / previous_revenue * 100')} END AS growth_pct
FROM (
  SELECT *, lag(revenue) OVER (PARTITION BY product_category_en ORDER BY year, month) AS previous_revenue
  FROM (SELECT p.product_category_en, f.year, f.month, {_sum('f.total_value')} AS revenue
        FROM delivered f JOIN dim_product p ON f.product_id = p.product_id
        GROUP BY p.product_category_en, f.year, f.month))
ORDER BY product_category_en NULLS LAST, year, month
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = STAR + f"""
SELECT s.seller_state, c.customer_state, count(*) AS item_rows, count(DISTINCT f.order_id) AS order_count,
       {_sum('f.total_value')} AS revenue,
       {_sum('f.freight_value')} / count(f.freight_value) AS avg_freight,
       avg(f.delivery_days)::DOUBLE AS avg_delivery_days
FROM delivered f
JOIN dim_seller s ON f.seller_id = s.seller_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY s.seller_state, c.customer_state
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = STAR + f"""
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders,
       {_round2('count(*) FILTER (WHERE late) * 100.0 / count(*)')} AS late_rate_pct,
       avg(delivery_days)::DOUBLE AS avg_delivery_days
FROM (SELECT DISTINCT f.order_id, c.customer_state,
             coalesce(f.order_delivered_customer_date > f.order_estimated_delivery_date, false) AS late,
             f.delivery_days
      FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id
      WHERE f.order_delivered_customer_date IS NOT NULL)
GROUP BY customer_state
ORDER BY late_rate_pct DESC NULLS LAST, customer_state NULLS LAST
"""

SELLER_LATE_DELIVERY_RATE_SQL = STAR + f"""
SELECT seller_id, seller_state, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       {_round2('count(*) FILTER (WHERE late) * 100.0 / count(*)')} AS late_rate_pct,
       avg(delivery_days)::DOUBLE AS avg_delivery_days
FROM (SELECT DISTINCT f.seller_id, s.seller_state, f.order_id,
             coalesce(f.order_delivered_customer_date > f.order_estimated_delivery_date, false) AS late,
             f.delivery_days
      FROM delivered f JOIN dim_seller s ON f.seller_id = s.seller_id
      WHERE f.order_delivered_customer_date IS NOT NULL)
GROUP BY seller_id, seller_state
HAVING count(*) >= 30
ORDER BY late_rate_pct DESC, orders DESC, seller_id
"""

PAYMENT_TYPE_MIX_SQL = STAR + f"""
SELECT o.year, o.month, p.payment_type, count(*) AS payment_rows, count(DISTINCT p.order_id) AS order_count,
       {_sum('p.payment_value')} AS total_value
FROM clean_payments p
JOIN (SELECT DISTINCT order_id, year(order_purchase_timestamp)::INTEGER AS year,
             month(order_purchase_timestamp)::INTEGER AS month FROM clean_orders) o ON p.order_id = o.order_id
GROUP BY o.year, o.month, p.payment_type
ORDER BY year, month, payment_type
"""

INSTALLMENT_PROFILE_SQL = STAR + f"""
SELECT payment_type, count(*) AS payment_rows, avg(payment_installments)::DOUBLE AS avg_installments,
       max(payment_installments) AS max_installments,
       CASE WHEN count(payment_installments) > 0 THEN
         {_round2('count(*) FILTER (WHERE payment_installments > 1) * 100.0 / count(payment_installments)')}
       END AS multi_installment_pct,
       {_sum('payment_value')} / count(payment_value) AS avg_value
FROM clean_payments GROUP BY payment_type
ORDER BY payment_rows DESC, payment_type
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = STAR + f"""
SELECT greatest(-30, least(30, delay))::INTEGER AS delay_days, count(*) AS orders,
       {_sum('r.review_score')} / count(r.review_score) AS avg_review_score
FROM (SELECT DISTINCT order_id,
             date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS delay
      FROM clean_orders
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL) o
JOIN reviews_per_order r ON o.order_id = r.order_id
GROUP BY 1 ORDER BY 1
"""

REPEAT_PURCHASE_RATE_SQL = STAR + f"""
SELECT customer_state, count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       {_round2('count(*) FILTER (WHERE orders >= 2) * 100.0 / count(*)')} AS repeat_rate_pct
FROM (SELECT c.customer_unique_id,
             first(c.customer_state ORDER BY f.order_purchase_timestamp, c.customer_state NULLS LAST)
               AS customer_state,
             count(DISTINCT f.order_id) AS orders
      FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id
      GROUP BY c.customer_unique_id)
GROUP BY customer_state
ORDER BY persons DESC, customer_state NULLS LAST
"""

CUSTOMER_RFM_SQL = STAR + f"""
SELECT c.customer_unique_id, min(f.order_purchase_timestamp) AS first_purchase,
       max(f.order_purchase_timestamp) AS last_purchase,
       date_diff('day', max(f.order_purchase_timestamp)::DATE,
         (SELECT max(order_purchase_timestamp)::DATE + 1 FROM delivered))::INTEGER AS recency_days,
       count(DISTINCT f.order_id) AS frequency, {_sum('f.total_value')} AS monetary,
       {_sum('f.total_value')} / count(f.total_value) AS avg_item_value
FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = STAR + f"""
SELECT product_category_en, item_rows, price_total, freight_total,
       CASE WHEN price_total = 0 OR isnan(price_total) THEN NULL
            ELSE {_round2('freight_total * 100 / price_total')} END AS freight_share_pct
FROM (SELECT p.product_category_en, count(*) AS item_rows, {_sum('f.price')} AS price_total,
             {_sum('f.freight_value')} AS freight_total
      FROM delivered f JOIN dim_product p ON f.product_id = p.product_id
      WHERE f.freight_value IS NOT NULL
      GROUP BY p.product_category_en)
ORDER BY freight_share_pct DESC NULLS LAST, product_category_en NULLS LAST
"""

BASKET_SIZE_DISTRIBUTION_SQL = STAR + f"""
SELECT items, count(*) AS orders, {_sum('order_value')} / count(order_value) AS avg_order_value
FROM (SELECT order_id, count(*) AS items, sum(try_cast(total_value AS DECIMAL(38,10))) AS order_value
      FROM fact_orders GROUP BY order_id)
GROUP BY items ORDER BY items
"""

TOP_PRODUCTS_BY_REVENUE_SQL = STAR + f"""
SELECT f.product_id, p.product_category_en, count(*) AS units, count(DISTINCT f.order_id) AS order_count,
       {_sum('f.total_value')} AS revenue
FROM delivered f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_category_en
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 20
"""

ORDER_PAYMENT_RECONCILIATION_SQL = STAR + """
SELECT order_id, items_total, payment_total,
       (try_cast(payment_total AS DECIMAL(38,10)) - try_cast(items_total AS DECIMAL(38,10)))::DOUBLE
         AS difference
FROM (SELECT o.order_id, i.items_total, p.total_payment_value AS payment_total
      FROM (SELECT DISTINCT order_id FROM clean_orders) o
      LEFT JOIN (SELECT order_id,
                        sum(try_cast(price + coalesce(freight_value, 0) AS DECIMAL(38,10)))::DOUBLE AS items_total
                 FROM clean_order_items GROUP BY order_id) i ON o.order_id = i.order_id
      LEFT JOIN payments_per_order p ON o.order_id = p.order_id)
WHERE items_total IS NULL OR payment_total IS NULL
   OR abs(try_cast(payment_total AS DECIMAL(38,10)) - try_cast(items_total AS DECIMAL(38,10))) > 0.01
"""

REVENUE_BY_WEEKDAY_SQL = STAR + f"""
SELECT d.weekday, {_sum('f.total_value')} AS revenue, count(DISTINCT f.order_id) AS order_count,
       count(*) AS item_rows
FROM delivered f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.weekday ORDER BY weekday
"""

CATEGORY_TRANSLATION_COVERAGE_SQL = STAR + f"""
SELECT p.product_category_pt, count(DISTINCT p.product_id) AS product_count, count(f.product_id) AS fact_rows,
       {_sum('f.total_value')} AS revenue
FROM dim_product p LEFT JOIN fact_orders f ON p.product_id = f.product_id
WHERE p.product_category_en IS NULL
GROUP BY p.product_category_pt
"""

TABLE_ROW_COUNTS_SQL = STAR + """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
ORDER BY table_name
"""

ORDER_STATUS_DISTRIBUTION_SQL = STAR + """
SELECT order_status, count(*) AS count FROM fact_orders GROUP BY order_status ORDER BY count DESC, order_status
"""

CUSTOMER_KEY_CARDINALITY_SQL = STAR + """
SELECT 'fact_orders' AS source, count(*) AS distinct_customers FROM (SELECT DISTINCT customer_id FROM fact_orders)
UNION ALL
SELECT 'dim_customer', count(*) FROM (SELECT DISTINCT customer_id FROM dim_customer)
"""

FACT_KEY_COMPLETENESS_SQL = STAR + """
SELECT count(*) AS total_orders, count(customer_id) AS orders_with_customer_id,
       count(product_id) AS orders_with_product_id, count(seller_id) AS orders_with_seller_id,
       count(date_id) AS orders_with_date_id
FROM fact_orders
"""

CUSTOMER_KEY_COMPLETENESS_SQL = STAR + """
SELECT count(*) AS total, count(customer_id) AS with_customer_id, count(customer_state) AS with_state
FROM dim_customer
"""

CUSTOMER_JOIN_COVERAGE_SQL = STAR + """
SELECT count(*) AS joined_records FROM fact_orders f JOIN dim_customer c ON f.customer_id = c.customer_id
"""

RECONCILE_ROW_COUNTS_SQL = STAR + """
SELECT t.table_name, t.row_count, e.expected, coalesce(t.row_count = e.expected, false) AS matches
FROM (SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
      UNION ALL SELECT 'dim_date', count(*) FROM dim_date
      UNION ALL SELECT 'dim_product', count(*) FROM dim_product
      UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
      UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders) t
LEFT JOIN (VALUES ('dim_customer', 99441), ('dim_product', 32951), ('dim_seller', 3095), ('dim_date', 634),
                  ('fact_orders', 112650)) e(table_name, expected) ON t.table_name = e.table_name
ORDER BY t.table_name
"""

RAW_REJECT_REPORT_SQL = STAR + f"""
SELECT 'raw_orders' AS source, 'bad_purchase_time' AS reason,
       count(*) FILTER (WHERE {_ts('order_purchase_timestamp')} IS NULL) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_order_items', 'bad_price', count(*) FILTER (WHERE {_num('price')} IS NULL) FROM raw_order_items
UNION ALL
SELECT 'raw_order_items', 'price_not_positive',
       count(*) FILTER (WHERE {_num('price')} IS NOT NULL AND NOT {_num('price')} > 0) FROM raw_order_items
UNION ALL
SELECT 'raw_payments', 'bad_installments',
       count(*) FILTER (WHERE NOT regexp_full_match(coalesce(payment_installments, ''), '[0-9]+')) FROM raw_payments
UNION ALL
SELECT 'raw_payments', 'bad_value',
       count(*) FILTER (WHERE regexp_full_match(coalesce(payment_installments, ''), '[0-9]+')
                          AND NOT regexp_full_match(coalesce(payment_value, ''), '[0-9.]+')) FROM raw_payments
UNION ALL
SELECT 'raw_reviews', 'bad_score',
       count(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN ('1', '2', '3', '4', '5')) FROM raw_reviews
"""

def _orphan(child: str, col: str, parent: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS orphan_rows,
       count(DISTINCT c.{col}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col}))
         AS orphan_keys
FROM {child} c WHERE c.{col} IS NOT NULL"""


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL".join(
    _orphan(c, k, p)
    for c, k, p in (
        ("raw_order_items", "order_id", "raw_orders"),
        ("raw_payments", "order_id", "raw_orders"),
        ("raw_reviews", "order_id", "raw_orders"),
        ("raw_orders", "customer_id", "raw_customers"),
        ("raw_order_items", "product_id", "raw_products"),
        ("raw_order_items", "seller_id", "raw_sellers"),
        ("raw_products", "product_category_name", "raw_category_translation"),
    )
)


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{s}' AS source, {k} AS key_value, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {s} GROUP BY ALL) GROUP BY {k} HAVING sum(n) > 1"""
    for s, k in (
        ("raw_orders", "order_id"),
        ("raw_reviews", "review_id"),
        ("raw_customers", "customer_id"),
        ("raw_products", "product_id"),
        ("raw_sellers", "seller_id"),
        ("raw_category_translation", "product_category_name"),
    )
)

def _null_profile(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND regexp_full_match("{c}", '[ \t\n\r\f\v]*')) AS blank_count,
       count(DISTINCT "{c}") AS distinct_count
FROM {table}"""
        for c in columns
    ]
    return "\nUNION ALL".join(parts)


def _raw_null_profile_sql() -> str:
    body = "\nUNION ALL".join(_null_profile(t, RAW_COLUMNS[t]) for t in ALL_RAW_TABLES)
    return f"SELECT * FROM ({body}) ORDER BY table_name, column_name"


RAW_NULL_PROFILE_SQL = _raw_null_profile_sql()

_CENTROIDS = f"""
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         {_sum(_num('geolocation_lat'))} / count(*) AS latitude,
         {_sum(_num('geolocation_lng'))} / count(*) AS longitude,
         count(*) AS points
  FROM raw_geolocation
  WHERE regexp_full_match(geolocation_zip_code_prefix, '[0-9]{{5}}')
    AND {_num('geolocation_lat')} BETWEEN -34.0 AND 6.0
    AND {_num('geolocation_lng')} BETWEEN -74.0 AND -34.0
  GROUP BY geolocation_zip_code_prefix
"""

ZIP_CENTROIDS_SQL = "SELECT * FROM (" + _CENTROIDS + ")"

FREIGHT_BY_DISTANCE_SQL = STAR + f""",
centroids AS ({_CENTROIDS}),
placed AS (
  SELECT f.freight_value, f.delivery_days,
         CASE WHEN p.product_weight_g > 0 THEN p.product_weight_g / 1000.0 END AS kg,
         2 * 6371.0088 * asin(sqrt(pow(sin(radians(cc.latitude - sc.latitude) / 2), 2)
           + cos(radians(sc.latitude)) * cos(radians(cc.latitude))
             * pow(sin(radians(cc.longitude - sc.longitude) / 2), 2))) AS km
  FROM delivered f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
  JOIN dim_seller s ON f.seller_id = s.seller_id
  JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.freight_value IS NOT NULL
)
SELECT distance_band, item_rows, avg_freight, freight_per_kg, avg_delivery_days FROM (
  SELECT CASE WHEN km < 100 THEN '0-100' WHEN km < 300 THEN '100-300' WHEN km < 700 THEN '300-700'
              WHEN km < 1500 THEN '700-1500' ELSE '1500+' END AS distance_band,
         count(*) AS item_rows, min(km) AS first_km,
         {_sum('freight_value')} / count(freight_value) AS avg_freight,
         {_sum('CASE WHEN kg IS NOT NULL THEN freight_value END')} / {_sum('kg')} AS freight_per_kg,
         avg(delivery_days)::DOUBLE AS avg_delivery_days
  FROM placed GROUP BY 1)
ORDER BY first_km
"""

# Exact hours between two times, NULL where one is missing.
def _hours(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600000000.0"


FULFILMENT_STAGE_TIMES_SQL = STAR + f""",
orders AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS purchased, {_ts('order_approved_at')} AS approved,
         {_ts('order_delivered_carrier_date')} AS handed_over, order_delivered_customer_date AS arrived,
         order_estimated_delivery_date AS estimate
  FROM clean_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
judged AS (
  SELECT o.*, coalesce(arrived > estimate, false) AS late,
         EXISTS (SELECT 1 FROM clean_order_items i
                 WHERE i.order_id = o.order_id AND o.handed_over > {_ts('i.shipping_limit_date')}) AS held_up
  FROM orders o
)
SELECT year(purchased)::INTEGER AS year, month(purchased)::INTEGER AS month, count(*) AS orders,
       avg({_hours('purchased', 'approved')}) AS avg_approval_hours,
       avg({_hours('approved', 'handed_over')}) AS avg_handling_hours,
       avg({_hours('handed_over', 'arrived')}) AS avg_transit_hours,
       count(*) FILTER (late) AS late_orders, count(*) FILTER (late AND held_up) AS late_handover_orders
FROM judged GROUP BY 1, 2 ORDER BY 1, 2
"""

SELLER_REVIEW_TREND_SQL = STAR + f""",
entries AS (
  SELECT DISTINCT seller_id, order_id, year, month, review_score, order_delivered_customer_date AS arrived,
         order_estimated_delivery_date AS estimate
  FROM delivered
),
months AS (
  SELECT seller_id, year, month, count(*) AS orders, {_round2('avg(review_score)')} AS avg_review_score,
         {_round2('count(*) FILTER (arrived > estimate) * 100.0::DOUBLE / nullif(count(arrived), 0)')} AS late_rate_pct
  FROM entries GROUP BY seller_id, year, month
)
SELECT *, {_round2('avg_review_score - lag(avg_review_score) OVER w')} AS score_change,
       {_round2('late_rate_pct - lag(late_rate_pct) OVER w')} AS late_rate_change
FROM months WINDOW w AS (PARTITION BY seller_id ORDER BY year, month)
ORDER BY seller_id, year, month
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = STAR + """,
bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_en AS category
  FROM delivered f JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_product p ON f.product_id = p.product_id
  WHERE p.product_category_en IS NOT NULL
),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS persons_both
  FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, persons_both, x.n AS persons_a, y.n AS persons_b,
       persons_both::DOUBLE * (SELECT count(DISTINCT person) FROM bought) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x ON x.category = category_a JOIN buyers y ON y.category = category_b
ORDER BY lift DESC, category_a, category_b
"""

CATEGORY_PRICE_BANDS_SQL = STAR + f""",
edges AS (SELECT unnest([0, 25, 50, 100, 250, 500, 1000])::DOUBLE AS low, unnest([25, 50, 100, 250, 500, 1000, NULL])::DOUBLE AS high),
bands AS (
  SELECT p.product_category_en, e.low AS price_over, e.high AS price_up_to, count(*) AS item_rows, {_sum('f.total_value')} AS revenue
  FROM delivered f JOIN dim_product p ON f.product_id = p.product_id
  JOIN edges e ON f.price > e.low AND (e.high IS NULL OR f.price <= e.high)
  GROUP BY 1, 2, 3
)
SELECT *, {_round2('item_rows * 100.0::DOUBLE / sum(item_rows) OVER (PARTITION BY product_category_en)')} AS item_share_pct
FROM bands ORDER BY product_category_en NULLS LAST, price_over
"""

REVIEW_WORD_SCORES_SQL = STAR + r"""
SELECT word, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews, avg(review_score) AS avg_review_score
FROM (
  SELECT DISTINCT review_id, review_score, lower(unnest(regexp_extract_all(
           concat_ws(chr(10), review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'))) AS word
  FROM clean_reviews)
GROUP BY word ORDER BY reviews DESC, word
"""

DIM_PERSON_HISTORY_SQL = STAR + """,
placed AS (
  SELECT DISTINCT o.order_id, o.order_purchase_timestamp AS bought_at, c.customer_unique_id, c.customer_zip_code_prefix,
         c.customer_city, c.customer_state
  FROM clean_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
),
numbered AS (
  SELECT *, row_number() OVER w AS n,
         row_number() OVER w - row_number() OVER (PARTITION BY customer_unique_id, customer_zip_code_prefix ORDER BY bought_at, order_id) AS run
  FROM placed WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought_at, order_id)
),
runs AS (
  SELECT customer_unique_id, customer_zip_code_prefix, run, min(n) AS first_n, count(*) AS orders
  FROM numbered GROUP BY 1, 2, 3
)
SELECT r.customer_unique_id, (row_number() OVER v)::INTEGER AS version, p.customer_zip_code_prefix, p.customer_city,
       p.customer_state, p.bought_at AS valid_from, lead(p.bought_at) OVER v AS valid_to, lead(p.bought_at) OVER v IS NULL AS is_current, r.orders
FROM runs r JOIN numbered p ON p.customer_unique_id = r.customer_unique_id AND p.n = r.first_n
WINDOW v AS (PARTITION BY r.customer_unique_id ORDER BY r.first_n)
"""

DAILY_ORDER_BACKLOG_SQL = STAR + f""",
taken AS (
  SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS purchased, {_ts('order_delivered_carrier_date')}::DATE AS handed_over,
         order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS due
  FROM clean_orders
  WHERE lower({_trim('order_status')}) NOT IN ('canceled', 'unavailable')
    AND NOT (lower({_trim('order_status')}) = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE AS day FROM taken)
SELECT day, count(order_id) AS open_orders, count(order_id) FILTER (handed_over IS NULL OR handed_over > day) AS at_seller,
       count(order_id) FILTER (handed_over <= day) AS with_carrier, count(order_id) FILTER (due <= day) AS overdue_orders,
       count(order_id) FILTER (delivered IS NULL) AS never_delivered
FROM days LEFT JOIN taken ON purchased <= day AND (delivered IS NULL OR delivered > day)
GROUP BY day ORDER BY day
"""

SALES_CUBE_SQL = STAR + f""",
sold AS (
  SELECT f.*, c.customer_state, c.customer_unique_id, p.product_category_en
  FROM delivered f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id LEFT JOIN dim_product p ON f.product_id = p.product_id
)
SELECT grouping(year) = 0 AS by_month, grouping(customer_state) = 0 AS by_state, grouping(product_category_en) = 0 AS by_category,
       year, month, customer_state, product_category_en, count(*) AS item_rows, {_sum('total_value')} AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS person_count
FROM sold
GROUP BY GROUPING SETS ((), (year, month), (customer_state), (product_category_en), (year, month, customer_state),
         (year, month, product_category_en), (customer_state, product_category_en), (year, month, customer_state, product_category_en))
HAVING count(*) > 0
"""

PRODUCT_ABC_CLASSES_SQL = STAR + """,
products AS (
  SELECT product_id, round(coalesce(sum(try_cast(total_value AS DECIMAL(38,10))), 0), 2)::DECIMAL(38,2) AS revenue
  FROM delivered GROUP BY product_id
),
ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(greatest(revenue, 0)) OVER w AS running, sum(greatest(revenue, 0)) OVER () AS total
  FROM products WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
),
shares AS (SELECT *, CASE WHEN total = 0 THEN 100 ELSE running::DOUBLE * 100 / total::DOUBLE END AS cumulative_pct FROM ranked),
placed AS (SELECT *, lag(cumulative_pct, 1, 0) OVER (ORDER BY revenue_rank) AS before FROM shares)
SELECT product_id, revenue::DOUBLE AS revenue, revenue_rank, cumulative_pct,
       CASE WHEN before < 80 THEN 'A' WHEN before < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed ORDER BY revenue_rank
"""

PUBLISH_CHECKED_WAREHOUSE_SQL = STAR + """,
failures AS (
  SELECT unnest(['customer_known', 'product_known', 'seller_known', 'freight_valid', 'delivery_after_purchase']) AS check_name,
         unnest([customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL),
                 product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL),
                 seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL),
                 freight_value IS NULL OR NOT isfinite(freight_value) OR freight_value < 0,
                 coalesce(order_delivered_customer_date < order_purchase_timestamp, false)]) AS failed
  FROM fact_orders
),
checks AS (SELECT check_name, count(*) AS fact_rows, count(*) FILTER (failed) AS failed_rows FROM failures GROUP BY check_name)
SELECT *, failed_rows * 100 <= fact_rows AS passed, bool_and(failed_rows * 100 <= fact_rows) OVER () AS published FROM checks
"""

ANONYMISE_INACTIVE_PERSONS_SQL = STAR + """,
months AS (
  SELECT customer_id, max(year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp)) AS last_month FROM clean_orders GROUP BY customer_id
),
inactive AS (
  SELECT customer_unique_id FROM dim_customer JOIN months USING (customer_id) WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id HAVING max(last_month) <= (SELECT max(last_month) FROM months) - 24
)
SELECT c.customer_id, CASE WHEN i.customer_unique_id IS NULL THEN c.customer_unique_id END AS customer_unique_id,
       CASE WHEN i.customer_unique_id IS NULL THEN c.customer_zip_code_prefix END AS customer_zip_code_prefix,
       CASE WHEN i.customer_unique_id IS NULL THEN c.customer_city END AS customer_city,
       c.customer_state, i.customer_unique_id IS NOT NULL AS anonymised
FROM dim_customer c LEFT JOIN inactive i ON c.customer_unique_id = i.customer_unique_id
"""

# Name of each job's reference statement.
REFERENCE_SQL = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "payments_per_order": PAYMENTS_PER_ORDER_SQL,
    "reviews_per_order": REVIEWS_PER_ORDER_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "revenue_by_state_orders": REVENUE_BY_STATE_ORDERS_SQL,
    "revenue_by_state_all_statuses": REVENUE_BY_STATE_ALL_STATUSES_SQL,
    "revenue_by_state_rounded": REVENUE_BY_STATE_ROUNDED_SQL,
    "top_category_per_state": TOP_CATEGORY_PER_STATE_SQL,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "customer_segments_unique_customers": CUSTOMER_SEGMENTS_UNIQUE_CUSTOMERS_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_retention_unique_customers": COHORT_RETENTION_UNIQUE_CUSTOMERS_SQL,
    "state_monthly_revenue": STATE_MONTHLY_REVENUE_SQL,
    "category_monthly_growth": CATEGORY_MONTHLY_GROWTH_SQL,
    "seller_customer_state_flows": SELLER_CUSTOMER_STATE_FLOWS_SQL,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "seller_late_delivery_rate": SELLER_LATE_DELIVERY_RATE_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "installment_profile": INSTALLMENT_PROFILE_SQL,
    "review_score_by_delivery_delay": REVIEW_SCORE_BY_DELIVERY_DELAY_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "order_payment_reconciliation": ORDER_PAYMENT_RECONCILIATION_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "category_translation_coverage": CATEGORY_TRANSLATION_COVERAGE_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "order_status_distribution": ORDER_STATUS_DISTRIBUTION_SQL,
    "customer_key_cardinality": CUSTOMER_KEY_CARDINALITY_SQL,
    "fact_key_completeness": FACT_KEY_COMPLETENESS_SQL,
    "customer_key_completeness": CUSTOMER_KEY_COMPLETENESS_SQL,
    "customer_join_coverage": CUSTOMER_JOIN_COVERAGE_SQL,
    "reconcile_row_counts": RECONCILE_ROW_COUNTS_SQL,
    "raw_reject_report": RAW_REJECT_REPORT_SQL,
    "orphan_key_report": ORPHAN_KEY_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "raw_null_profile": RAW_NULL_PROFILE_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "seller_cohort_activity": SELLER_COHORT_ACTIVITY_SQL,
    "state_delivery_sla": STATE_DELIVERY_SLA_SQL,
    "freight_by_distance": FREIGHT_BY_DISTANCE_SQL,
    "fulfilment_stage_times": FULFILMENT_STAGE_TIMES_SQL,
    "seller_review_trend": SELLER_REVIEW_TREND_SQL,
    "categories_bought_together": CATEGORIES_BOUGHT_TOGETHER_SQL,
    "category_price_bands": CATEGORY_PRICE_BANDS_SQL,
    "review_word_scores": REVIEW_WORD_SCORES_SQL,
    "dim_person_history": DIM_PERSON_HISTORY_SQL,
    "daily_order_backlog": DAILY_ORDER_BACKLOG_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
    "publish_checked_warehouse": PUBLISH_CHECKED_WAREHOUSE_SQL,
    "anonymise_inactive_persons": ANONYMISE_INACTIVE_PERSONS_SQL,
}
