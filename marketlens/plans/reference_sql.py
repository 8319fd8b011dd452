"""DuckDB SQL stating what reports return, used to cross-check the Spark plans.

Each entry is the SQL of one report over the raw tables registered as views under their
table names. Shared cleaning steps are written once as named CTEs and prefixed to the
reports that use them.
"""

from __future__ import annotations

# Trim leading and trailing white space; empty text becomes NULL.
def _t(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


CTES = {
    "clean_orders": f"""
clean_orders AS (
  SELECT DISTINCT order_id, customer_id,
    coalesce(try_strptime(od, '%Y-%m-%d %H:%M:%S'), try_strptime(od, '%Y-%m-%dT%H:%M:%S'),
             try_strptime(od, '%Y-%m-%d'), try_strptime(od, '%m/%d/%Y')) AS order_ts,
    status, payment_status,
    CASE WHEN shipping_status = 'in-transit' THEN 'in_transit' ELSE shipping_status END AS shipping_status,
    total_amount, shipping_address, billing_address, notes, ingested_at, od
  FROM (SELECT order_id, customer_id, {_t('order_date')} AS od, {_t('status')} AS status,
               {_t('payment_status')} AS payment_status, {_t('shipping_status')} AS shipping_status, total_amount,
               {_t('shipping_address')} AS shipping_address, {_t('billing_address')} AS billing_address,
               {_t('notes')} AS notes, ingested_at
        FROM web_orders WHERE coalesce({_t('order_date')} <> 'order_date', TRUE))
),
orders AS (SELECT * EXCLUDE (od) FROM clean_orders WHERE order_id IS NOT NULL AND order_ts IS NOT NULL)""",
    "customers": f"""
customers AS (
  SELECT customer_id, {_t('name')} AS name, {_t('email')} AS email, {_t('phone')} AS phone,
         {_t('address')} AS address, {_t('city')} AS city, {_t('state')} AS state, {_t('zip_code')} AS zip_code,
         {_t('country')} AS country, registration_date, loyalty IS NOT NULL AS is_member,
         loyalty.member_id AS member_id, loyalty.tier AS tier, loyalty.points_balance AS points_balance,
         loyalty.points_earned_lifetime AS points_earned_lifetime, loyalty.points_redeemed AS points_redeemed,
         loyalty.join_date AS join_date, loyalty.last_activity_date AS last_activity_date,
         loyalty.status AS member_status
  FROM shoppers)""",
    "lines": "lines AS (SELECT DISTINCT * FROM order_lines)",
    "valid": "valid AS (SELECT * FROM orders WHERE total_amount > 0)",
    "current": """
current AS (
  SELECT shipment_id, arg_max_null(order_id, updated_at) AS order_id, arg_max_null(status, updated_at) AS status,
         max(updated_at) AS updated_at, min(updated_at) AS first_update_at,
         count(DISTINCT updated_at) AS update_count, arg_max_null(carrier, updated_at) AS carrier,
         arg_max_null(tracking_number, updated_at) AS tracking_number, arg_max_null(shipped_date, updated_at) AS shipped_date,
         arg_max_null(estimated_delivery_date, updated_at) AS estimated_delivery_date,
         max(delivered_date) AS delivered_date, arg_max_null(destination_state, updated_at) AS destination_state,
         arg_max_null(zone, updated_at) AS zone, arg_max_null(miles, updated_at) AS miles,
         arg_max_null(base_cost, updated_at) AS base_cost, arg_max_null(fuel_cost, updated_at) AS fuel_cost,
         arg_max_null(insurance_cost, updated_at) AS insurance_cost, arg_max_null(handling_cost, updated_at) AS handling_cost,
         arg_max_null(shipping_cost, updated_at) AS shipping_cost, arg_max_null(weight_kg, updated_at) AS weight_kg,
         arg_max_null(address_validated, updated_at) AS address_validated,
         bool_or(status IN ('delayed', 'exception')) AS had_issue, bool_or(status = 'delayed') AS had_delay
  FROM shipment_updates GROUP BY shipment_id)""",
    "rates": """
rates AS (
  SELECT campaign_id, max(campaign_name) AS campaign_name, max(campaign_type) AS campaign_type,
         max(CASE WHEN channel = 'Social Media' THEN 'Social' ELSE channel END) AS channel, max(status) AS status,
         max(budget) AS budget, max(spent) AS spent, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
         sum(revenue)::DECIMAL(22,2) AS revenue
  FROM (SELECT DISTINCT * FROM campaign_days) GROUP BY campaign_id),
rated AS (
  SELECT *, coalesce(100.0 * (revenue - spent) / nullif(spent, 0), 0)::DOUBLE AS roi,
         coalesce(100.0 * clicks / nullif(impressions, 0), 0)::DOUBLE AS ctr,
         coalesce(100.0 * conversions / nullif(clicks, 0), 0)::DOUBLE AS cvr
  FROM rates)""",
    "stock": """
latest_counts AS (
  SELECT * FROM inventory_counts
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY count_date DESC) = 1),
stock AS (
  SELECT c.product_id, c.warehouse_id, p.category, c.count_date, c.system_qty, c.physical_qty,
         coalesce(c.physical_qty, c.system_qty) AS stock, c.physical_qty - c.system_qty AS variance,
         ((c.physical_qty - c.system_qty) * c.unit_value)::DECIMAL(21,2) AS value_impact, c.reorder_point,
         c.reorder_point * 2 AS reorder_qty,
         CASE WHEN c.reorder_point IS NULL THEN NULL
              WHEN coalesce(c.physical_qty, c.system_qty) < 0.5 * c.reorder_point THEN 'critical'
              WHEN coalesce(c.physical_qty, c.system_qty) < c.reorder_point THEN 'low'
              WHEN coalesce(c.physical_qty, c.system_qty) > 3 * c.reorder_point THEN 'overstocked'
              WHEN coalesce(c.physical_qty, c.system_qty) >= 1.5 * c.reorder_point THEN 'good'
              ELSE 'adequate' END AS status,
         c.warehouse_name, c.warehouse_capacity
  FROM latest_counts c LEFT JOIN (SELECT DISTINCT ON (product_id) product_id, category FROM products) p
       USING (product_id))""",
    "alerts": """
hours AS (
  SELECT date_trunc('hour', payment_date) AS bucket_start, count(*) AS payments,
         count_if(status = 'failed') AS failed
  FROM payments GROUP BY 1),
alerts AS (
  SELECT bucket_start, 'error_rate' AS rule, 100.0 * failed / payments AS value, 5.0 AS threshold,
         'high' AS severity FROM hours WHERE 100.0 * failed / payments > 5
  UNION ALL
  SELECT bucket_start, 'failed_payments', failed::DOUBLE, 10.0, 'critical' FROM hours WHERE failed > 10)""",
    "monthly": """
monthly AS (
  SELECT year(order_ts)::INT AS year, month(order_ts)::INT AS month, sum(total_amount)::DECIMAL(22,2) AS revenue,
         count(*) AS orders, count(DISTINCT customer_id) AS customers
  FROM valid GROUP BY 1, 2)""",
    "regional": """
regional AS (
  SELECT c.state, sum(v.total_amount)::DECIMAL(22,2) AS revenue, count(*) AS orders,
         count(DISTINCT v.customer_id) AS customers,
         coalesce(sum(v.total_amount) FILTER (WHERE year(v.order_ts) = 2025), 0)::DECIMAL(22,2) AS revenue_2025,
         coalesce(sum(v.total_amount) FILTER (WHERE year(v.order_ts) = 2024), 0)::DECIMAL(22,2) AS revenue_2024
  FROM valid v JOIN customers c USING (customer_id) WHERE c.state IS NOT NULL GROUP BY c.state)""",
}

# Dependencies between the CTEs.
NEEDS = {"valid": ["clean_orders"], "monthly": ["valid"], "regional": ["valid", "customers"]}


def with_ctes(names: list[str], body: str) -> str:
    """Prefix ``body`` with the named CTEs (and what they depend on), in dependency order."""
    ordered: list[str] = []

    def add(n: str) -> None:
        for dep in NEEDS.get(n, []):
            add(dep)
        if n not in ordered:
            ordered.append(n)
    for n in names:
        add(n)
    return "WITH " + ",\n".join(CTES[n].strip() for n in ordered) + "\n" + body.strip()


REFERENCE_SQL: dict[str, str] = {
    "dashboard_metrics": with_ctes(["valid"], """
SELECT CASE WHEN cur_n = 0 THEN 0 ELSE cur_r END::DECIMAL(22,2) AS revenue, cur_n AS orders,
       CASE WHEN cur_n = 0 THEN 0 ELSE cur_r / cur_n END::DOUBLE AS aov,
       CASE WHEN cur_n = 0 OR prev_r = 0 THEN 0 ELSE 100.0 * (cur_r - prev_r) / prev_r END::DOUBLE AS revenue_delta,
       CASE WHEN cur_n = 0 OR prev_n = 0 THEN 0 ELSE 100.0 * (cur_n - prev_n) / prev_n END::DOUBLE AS orders_delta
FROM (SELECT coalesce(sum(total_amount) FILTER (WHERE order_ts >= TIMESTAMP '2025-10-03'), 0) AS cur_r,
             count(*) FILTER (WHERE order_ts >= TIMESTAMP '2025-10-03') AS cur_n,
             coalesce(sum(total_amount) FILTER (WHERE order_ts >= TIMESTAMP '2025-07-05'
                                                 AND order_ts < TIMESTAMP '2025-10-03'), 0) AS prev_r,
             count(*) FILTER (WHERE order_ts >= TIMESTAMP '2025-07-05' AND order_ts < TIMESTAMP '2025-10-03') AS prev_n
      FROM valid)"""),
    "daily_revenue": with_ctes(["clean_orders"], """
SELECT order_ts::DATE AS day, sum(total_amount)::DECIMAL(22,2) AS revenue, count(*) AS orders
FROM orders WHERE total_amount IS NOT NULL AND order_ts >= TIMESTAMP '2025-12-02' GROUP BY 1"""),
    "catalog_kpis": with_ctes(["valid"], """
SELECT (SELECT count(*) FROM shoppers) AS total_customers,
       (SELECT count(*) FROM shoppers WHERE registration_date >= DATE '2025-10-03') AS new_customers,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM products WHERE stock_quantity < 10) AS low_stock_items,
       (SELECT count(*) FROM valid WHERE order_ts >= TIMESTAMP '2025-10-03') AS period_orders,
       (100.0 * (SELECT count(*) FROM return_requests)
        / greatest((SELECT count(*) FROM valid WHERE order_ts >= TIMESTAMP '2025-10-03'), 1))::DOUBLE AS return_rate"""),
    "top_products_by_price": """
SELECT row_number() OVER (ORDER BY price DESC, product_id)::INT AS rank, product_id, name, price
FROM products WHERE price IS NOT NULL ORDER BY price DESC, product_id LIMIT 10""",
    "customers_by_country": with_ctes(["customers"], """
SELECT row_number() OVER (ORDER BY n DESC, country)::INT AS rank, country, n AS customers
FROM (SELECT country, count(*) AS n FROM customers WHERE country IS NOT NULL GROUP BY country)
ORDER BY n DESC, country LIMIT 10"""),
    "customer_contact_audit": """
SELECT count(*) AS total, count_if(email IS NULL) AS null_email,
       count_if(email IS NOT NULL AND NOT email LIKE '%@%.%') AS bad_email,
       count_if(phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{3}-[0-9]{4}')) AS bad_phone,
       count_if(address IS NULL) AS null_address
FROM shoppers""",
    "customer_quality_audit": with_ctes(["customers"], """
SELECT customer_id, name, email, issues, len(issues)::INT AS issue_count,
       CASE WHEN email IS NULL THEN 'critical'
            WHEN (email NOT LIKE '%@%' OR email NOT LIKE '%.%') OR phone IS NULL THEN 'high'
            ELSE 'medium' END AS severity
FROM (SELECT *, list_filter([
        CASE WHEN email IS NULL THEN 'Missing Email' END,
        CASE WHEN email IS NOT NULL AND (position('@' IN email) = 0 OR position('.' IN email) = 0)
             THEN 'Invalid Email Format' END,
        CASE WHEN phone IS NULL THEN 'Missing Phone' END,
        CASE WHEN phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) < 10
             THEN 'Invalid Phone Format' END,
        CASE WHEN address IS NULL THEN 'Missing Address' END], lambda x: x IS NOT NULL) AS issues
      FROM customers)
WHERE len(issues) > 0"""),
    "customer_duplicate_groups": with_ctes(["customers"], """
, email_groups AS (
  SELECT email AS k, count(*) AS records, min(customer_id) AS representative_id,
         arg_min_null(name, customer_id) AS customer_name, email
  FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
name_groups AS (
  SELECT name AS k, count(*) AS records, min(customer_id) AS representative_id, name AS customer_name,
         arg_min_null(email, customer_id) AS email
  FROM customers WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
     AND name NOT IN (SELECT customer_name FROM email_groups WHERE customer_name IS NOT NULL)),
all_groups AS (
  SELECT 0 AS kind, * FROM email_groups UNION ALL SELECT 1 AS kind, * FROM name_groups)
SELECT 'DUP-' || lpad(CAST(row_number() OVER (ORDER BY kind, records DESC, k) AS VARCHAR), 3, '0') AS group_id,
       CASE WHEN kind = 0 THEN 'Email Match' ELSE 'Exact Name Match' END AS match_type,
       CASE WHEN kind = 0 THEN 100 ELSE 85 END::INT AS confidence, records, customer_name, email, representative_id
FROM all_groups"""),
    "customer_dedup_merge": with_ctes(["customers"], """
SELECT c.customer_id, coalesce(g.canonical_id, c.customer_id) AS canonical_id,
       coalesce(g.canonical_id <> c.customer_id, FALSE) AS is_duplicate, coalesce(g.n, 1)::BIGINT AS group_size
FROM customers c LEFT JOIN (SELECT email, min(customer_id) AS canonical_id, count(*) AS n FROM customers
                            WHERE email IS NOT NULL GROUP BY email) g USING (email)"""),
    "customer_segments": with_ctes(["clean_orders", "customers"], """
SELECT segment, count(*) AS customers, avg(revenue)::DOUBLE AS avg_revenue, avg(n)::DOUBLE AS avg_orders
FROM (SELECT c.customer_id, coalesce(o.n, 0) AS n, coalesce(o.revenue, 0) AS revenue,
             CASE WHEN coalesce(o.n, 0) >= 10 AND coalesce(o.revenue, 0) >= 1500 THEN 'High Value'
                  WHEN coalesce(o.n, 0) >= 5 THEN 'Regular' WHEN coalesce(o.n, 0) >= 1 THEN 'New Customers'
                  ELSE 'At Risk' END AS segment
      FROM customers c LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS revenue FROM orders
                                  WHERE total_amount IS NOT NULL GROUP BY customer_id) o USING (customer_id))
GROUP BY segment"""),
    "rfm_scores": with_ctes(["clean_orders"], """
, base AS (
  SELECT customer_id, floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(order_ts))) / 86400000000)::INT AS recency,
         count(*) AS frequency, sum(total_amount)::DECIMAL(22,2) AS monetary
  FROM orders WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY customer_id),
edges AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS m,
         count(*) AS n FROM base),
ranked AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS fr FROM base)
SELECT customer_id, recency, frequency, monetary,
       (6 - (1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT + (recency > r[4])::INT))::INT
         AS r_score,
       (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (fr - 1) / (n - 1))) END)::INT AS f_score,
       (1 + (monetary::DOUBLE > m[1])::INT + (monetary::DOUBLE > m[2])::INT + (monetary::DOUBLE > m[3])::INT
          + (monetary::DOUBLE > m[4])::INT)::INT AS m_score,
       '' AS rfm_score
FROM ranked, edges"""),
    "product_defect_counts": """
SELECT count(*) AS total, count_if(price IS NULL OR price = 0) AS zero_or_null_price,
       count_if(description IS NULL) AS null_description, count_if(category IS NULL) AS null_category,
       count_if(image_url IS NULL) AS null_image, count_if(name IS NULL) AS null_name
FROM products""",
    "product_quality_kpis": """
SELECT count(*) AS products, count_if(clean) AS clean_products, (100.0 * count_if(clean) / count(*))::DOUBLE AS clean_share,
       count_if(description IS NULL) AS missing_descriptions, count_if(price IS NULL OR price <= 0) AS price_issues
FROM (SELECT *, name IS NOT NULL AND price IS NOT NULL AND price > 0 AND description IS NOT NULL
                AND category IS NOT NULL AND image_url IS NOT NULL AS clean FROM products)""",
    "order_audit_summary": with_ctes(["clean_orders"], """
SELECT 'total_orders' AS metric, count(*) AS value FROM orders
UNION ALL SELECT 'pending', count_if(status = 'pending') FROM orders
UNION ALL SELECT 'processing', count_if(status = 'processing') FROM orders
UNION ALL SELECT 'shipped', count_if(status = 'shipped') FROM orders
UNION ALL SELECT 'completed', count_if(status = 'completed') FROM orders
UNION ALL SELECT 'cancelled', count_if(status = 'cancelled') FROM orders
UNION ALL SELECT 'null_customer', count_if(customer_id IS NULL) FROM orders
UNION ALL SELECT 'price_mismatch_notes', count_if(contains(notes, 'PRICE_MISMATCH')) FROM orders"""),
    "order_integrity_audit": with_ctes(["clean_orders", "lines"], """
SELECT * FROM (
  SELECT o.order_id, o.customer_id, o.total_amount, coalesce(l.s, 0)::DECIMAL(22,2) AS calculated_total,
         (coalesce(l.s, 0) - o.total_amount)::DECIMAL(23,2) AS discrepancy,
         CASE WHEN o.customer_id IS NULL THEN 'Orphaned Order'
              WHEN abs(coalesce(l.s, 0) - o.total_amount) > 0.01 THEN 'Price Mismatch'
              WHEN o.total_amount <= 0 THEN 'Invalid Total' END AS issue
  FROM orders o LEFT JOIN (SELECT order_id, sum(total_price) AS s FROM lines GROUP BY order_id) l USING (order_id))
WHERE issue IS NOT NULL"""),
    "order_payment_view": with_ctes(["clean_orders"], """
SELECT o.order_id, o.customer_id, o.total_amount, o.payment_status, coalesce(p.txn, 'Pending') AS transaction_id,
       coalesce(p.n, 0)::BIGINT AS payment_attempts
FROM orders o LEFT JOIN (
  SELECT order_id, arg_max(transaction_id, (payment_date, payment_id)) FILTER (WHERE transaction_id IS NOT NULL) AS txn,
         count(*) AS n
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id) p USING (order_id)"""),
    "order_status_share": with_ctes(["clean_orders"], """
SELECT status, count(*) AS orders, round(100.0 * count(*) / (SELECT count(*) FROM orders), 2)::DECIMAL(5,2) AS share,
       (SELECT min(order_ts) FROM orders) AS first_order, (SELECT max(order_ts) FROM orders) AS last_order,
       datediff('day', (SELECT min(order_ts) FROM orders)::DATE, (SELECT max(order_ts) FROM orders)::DATE)::INT AS span_days
FROM orders GROUP BY status"""),
    "monthly_order_volume": with_ctes(["clean_orders"], """
SELECT m.month, coalesce(c.n, 0) AS orders
FROM (SELECT (DATE '2026-01-01' - INTERVAL (i) MONTH)::DATE AS month FROM range(1, 7) t(i)) m
LEFT JOIN (SELECT date_trunc('month', order_ts)::DATE AS month, count(*) AS n FROM orders GROUP BY 1) c USING (month)"""),
    "order_date_stats": f"""
SELECT total_rows, null_rows, valid_rows, total_rows - null_rows - valid_rows AS invalid_rows, earliest, latest,
       floor((epoch_us(latest) - epoch_us(earliest)) / 86400000000)::INT AS span_days
FROM (SELECT count(*) AS total_rows, count_if(od IS NULL) AS null_rows, count_if(ts IS NOT NULL) AS valid_rows,
             min(ts) AS earliest, max(ts) AS latest
      FROM (SELECT od, coalesce(try_strptime(od, '%Y-%m-%d %H:%M:%S'), try_strptime(od, '%Y-%m-%dT%H:%M:%S'),
                                try_strptime(od, '%Y-%m-%d'), try_strptime(od, '%m/%d/%Y')) AS ts
            FROM (SELECT {_t('order_date')} AS od FROM web_orders)))""",
    "stock_status": with_ctes(["stock"], """
SELECT product_id, warehouse_id, category, count_date, system_qty, physical_qty, stock, variance, value_impact,
       reorder_point, reorder_qty, status FROM stock"""),
    "movement_kind_counts": """
SELECT kind, count(*) AS movements, sum(quantity)::BIGINT AS units FROM (SELECT DISTINCT * FROM stock_movements)
GROUP BY kind""",
    "movement_ledger": """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
opening AS (SELECT product_id, warehouse_id, arg_max(system_qty, count_date)::BIGINT AS opening FROM inventory_counts
            WHERE count_date <= DATE '2025-07-01' GROUP BY 1, 2)
SELECT movement_id, product_id, warehouse_id, moved_at, kind, quantity,
       (coalesce(o.opening, 0) + coalesce(sum(quantity) OVER (PARTITION BY product_id, warehouse_id
           ORDER BY moved_at, movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS before_qty,
       (coalesce(o.opening, 0) + sum(quantity) OVER (PARTITION BY product_id, warehouse_id
           ORDER BY moved_at, movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS after_qty
FROM m LEFT JOIN opening o USING (product_id, warehouse_id)""",
    "stock_trend": """
SELECT date_trunc('week', count_date)::DATE AS week, sum(system_qty)::BIGINT AS system_total,
       coalesce(sum(physical_qty), 0)::BIGINT AS physical_total, count(*) AS positions,
       count_if(physical_qty IS NULL) AS uncounted
FROM inventory_counts GROUP BY 1""",
    "vendor_rating_histogram": """
SELECT floor(rating)::INT AS stars, count(*) AS vendors FROM vendor_profiles WHERE rating IS NOT NULL GROUP BY 1""",
    "vendor_category_stats": """
SELECT category, count(*) AS vendors, avg(rating)::DOUBLE AS avg_rating, avg(quality_score)::DOUBLE AS avg_quality,
       avg(on_time_delivery_pct)::DOUBLE AS avg_on_time
FROM vendor_profiles WHERE category IS NOT NULL GROUP BY category""",
    "contract_status": """
SELECT contract.contract_id AS contract_id, vendor_id, contract.end_date AS end_date,
       datediff('day', DATE '2026-01-01', contract.end_date)::INT AS days_to_expiry,
       CASE WHEN contract.end_date IS NULL THEN 'active'
            WHEN datediff('day', DATE '2026-01-01', contract.end_date) < 0 THEN 'expired'
            WHEN datediff('day', DATE '2026-01-01', contract.end_date) < 30 THEN 'pending' ELSE 'active' END
         AS derived_status,
       contract.status AS stored_status, contract.contract_value AS contract_value, contract.auto_renew AS auto_renew
FROM vendor_profiles WHERE contract IS NOT NULL""",
    "campaign_rates": with_ctes(["rates"], "SELECT * FROM rated"),
    "channel_conversions": with_ctes(["rates"], """
SELECT channel, count(*) AS campaigns, sum(conversions)::BIGINT AS conversions, sum(revenue)::DECIMAL(32,2) AS revenue
FROM rated GROUP BY channel"""),
    "campaign_weekly_trend": """
SELECT date_trunc('week', day)::DATE AS week, sum(conversions)::BIGINT AS conversions,
       sum(revenue)::DECIMAL(22,2) AS revenue, count(DISTINCT campaign_id) AS active_campaigns
FROM (SELECT DISTINCT * FROM campaign_days) GROUP BY 1""",
    "payment_kpis": """
SELECT count(*) AS transactions, (100.0 * count_if(status = 'completed') / count(*))::DOUBLE AS completed_share,
       sum(amount)::DECIMAL(22,2) AS volume, count_if(status = 'pending') AS pending,
       count_if(status = 'completed') AS completed, count_if(status = 'failed') AS failed,
       count_if(status = 'refunded') AS refunded, count_if(status = 'cancelled') AS cancelled,
       count_if(risk_score < 50) AS low_risk, (100.0 * count_if(status = 'failed') / count(*))::DOUBLE AS failure_rate,
       (100.0 * count_if(chargeback IS NOT NULL) / count(*))::DOUBLE AS chargeback_rate
FROM payments""",
    "payment_method_summary": """
SELECT payment_method, count(*) AS transactions, sum(amount)::DECIMAL(22,2) AS volume,
       (100.0 * count_if(status = 'completed') / count(*))::DOUBLE AS success_rate,
       (100.0 * count_if(status = 'failed') / count(*))::DOUBLE AS failure_rate
FROM payments GROUP BY payment_method""",
    "payment_monthly_trend": """
SELECT date_trunc('month', payment_date)::DATE AS month, count(*) AS payments,
       count_if(status = 'completed') AS successful, count_if(status = 'failed') AS failed
FROM payments GROUP BY 1""",
    "payment_failure_summary": """
SELECT failure_reason, min(error_code) AS error_code, count(*) AS failures, count_if(retryable) AS retryable,
       count_if(NOT retryable) AS non_retryable, sum(amount)::DECIMAL(22,2) AS failed_value
FROM payments WHERE status = 'failed' GROUP BY failure_reason""",
    "chargeback_summary": """
SELECT coalesce(reason, 'ALL') AS reason, chargebacks, disputed, won, lost, amount FROM (
  SELECT chargeback.reason AS reason, count(*) AS chargebacks, count_if(chargeback.status = 'disputed') AS disputed,
         count_if(chargeback.status = 'won') AS won, count_if(chargeback.status = 'lost') AS lost,
         coalesce(sum(chargeback.amount), 0)::DECIMAL(22,2) AS amount, grouping(chargeback.reason) AS g
  FROM payments WHERE chargeback IS NOT NULL GROUP BY ROLLUP (chargeback.reason))
WHERE g = 1 OR reason IS NOT NULL
UNION ALL
SELECT NULL, count(*), count_if(chargeback.status = 'disputed'), count_if(chargeback.status = 'won'),
       count_if(chargeback.status = 'lost'), coalesce(sum(chargeback.amount), 0)::DECIMAL(22,2)
FROM payments WHERE chargeback IS NOT NULL AND chargeback.reason IS NULL HAVING count(*) > 0""",
    "risk_band_counts": """
SELECT b.band, b.action, count(p.amount) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(22,2) AS amount
FROM (VALUES ('critical', 'block'), ('high', 'verify'), ('medium', 'review'), ('low', 'approve')) b(band, action)
LEFT JOIN (SELECT amount, CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 70 THEN 'high'
                               WHEN risk_score >= 50 THEN 'medium' ELSE 'low' END AS band
           FROM payments WHERE risk_score IS NOT NULL) p USING (band)
GROUP BY b.band, b.action""",
    "fraud_kpis": """
SELECT count(*) AS screened, count_if(risk_status IN ('flagged', 'blocked', 'reviewing')) AS flagged,
       count_if(risk_status = 'blocked') AS blocked,
       coalesce(sum(amount) FILTER (WHERE risk_status = 'blocked'), 0)::DECIMAL(22,2) AS amount_saved,
       count_if(risk_status = 'reviewing') AS reviewing, count_if(risk_status = 'cleared') AS cleared,
       count_if(risk_status = 'blocked') > 20 OR count_if(risk_status IN ('flagged', 'blocked', 'reviewing')) > 40 AS alarm
FROM payments WHERE risk_status IS NOT NULL""",
    "top_risks": """
SELECT row_number() OVER (ORDER BY risk_score DESC, payment_id)::INT AS position, payment_id, customer_id, amount,
       risk_score, risk_status, coalesce(indicators[1], 'Fraud detected') AS first_indicator
FROM payments WHERE risk_score >= 90 ORDER BY risk_score DESC, payment_id LIMIT 5""",
    "location_risk": """
SELECT row_number() OVER (ORDER BY n DESC, location)::INT AS rank, location, n AS payments, avg_score, amount FROM (
  SELECT location, count(*) AS n, avg(risk_score)::DOUBLE AS avg_score, sum(amount)::DECIMAL(22,2) AS amount
  FROM payments WHERE risk_score IS NOT NULL AND location IS NOT NULL GROUP BY location)
ORDER BY n DESC, location LIMIT 10""",
    "weighted_risk_score": """
SELECT payment_id, score,
       CASE WHEN score >= 90 THEN 'critical' WHEN score >= 70 THEN 'high' WHEN score >= 50 THEN 'medium' ELSE 'low' END
         AS band, risk_score AS stored_score, score - risk_score AS difference
FROM (SELECT payment_id, risk_score,
             25 * coalesce(risk_factors.payment, 0) + 20 * coalesce(risk_factors.history, 0)
             + 18 * coalesce(risk_factors.velocity, 0) + 15 * coalesce(risk_factors.geolocation, 0)
             + 12 * coalesce(risk_factors.value, 0) + 10 * coalesce(risk_factors.device, 0) AS score
      FROM payments WHERE risk_factors IS NOT NULL)""",
    "velocity_check": """
SELECT payment_id, customer_id, payment_date, recent FROM (
  SELECT payment_id, customer_id, payment_date,
         count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(payment_date)
                        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS recent
  FROM payments WHERE customer_id IS NOT NULL)
WHERE recent > 3""",
    "indicator_frequency": """
SELECT indicator, count(*) AS payments,
       floor(100.0 * count(*) / (SELECT count(*) FROM payments WHERE indicators IS NOT NULL))::BIGINT AS share
FROM (SELECT DISTINCT payment_id, unnest(indicators) AS indicator FROM payments WHERE indicators IS NOT NULL)
WHERE indicator IS NOT NULL GROUP BY indicator""",
    "fraud_detection_metrics": """
SELECT week, attempts, blocked, caught, 100.0 * caught / nullif(attempts, 0) AS catch_rate, flagged_labelled,
       false_flags, 100.0 * false_flags / nullif(flagged_labelled, 0) AS false_flag_rate
FROM (SELECT date_trunc('week', payment_date)::DATE AS week, count_if(is_fraud) AS attempts,
             count_if(risk_status = 'blocked') AS blocked,
             count_if(is_fraud AND risk_status IN ('blocked', 'flagged', 'reviewing')) AS caught,
             count_if(risk_status IN ('blocked', 'flagged', 'reviewing') AND is_fraud IS NOT NULL) AS flagged_labelled,
             count_if(risk_status IN ('blocked', 'flagged', 'reviewing') AND NOT is_fraud) AS false_flags
      FROM payments GROUP BY 1)""",
    "evaluate_alerts": with_ctes(["alerts"], "SELECT * FROM alerts"),
    "alert_kpis": with_ctes(["alerts"], """
SELECT count(*) AS total, count_if(severity = 'critical') AS critical, count_if(severity = 'high') AS high,
       coalesce(100.0 * count_if(severity = 'critical') / nullif(count(*), 0), 0)::DOUBLE AS critical_share,
       2 AS enabled_rules FROM alerts"""),
    "alert_hourly_trend": with_ctes(["alerts"], """
SELECT hour(bucket_start)::INT AS hour, severity, rule, count(*) AS alerts FROM alerts GROUP BY 1, 2, 3"""),
    "shipping_kpis": with_ctes(["current"], """
SELECT count(*) AS shipments, count_if(status = 'delivered') AS delivered,
       (100.0 * count_if(status = 'delivered') / count(*))::DOUBLE AS delivered_rate,
       count_if(NOT address_validated) AS address_issues,
       (100.0 * count_if(NOT address_validated) / count(*))::DOUBLE AS address_issue_rate,
       count_if(status = 'delayed') AS delayed, (100.0 * count_if(status = 'delayed') / count(*))::DOUBLE AS delayed_rate,
       count_if(status = 'in_transit') AS in_transit, count_if(status = 'exception') AS exceptions
FROM current"""),
    "shipment_monthly_trend": with_ctes(["current"], """
SELECT date_trunc('month', shipped_date)::DATE AS month, count(*) AS shipments, count_if(had_delay) AS delayed
FROM current GROUP BY 1"""),
    "return_cost_impact": """
SELECT * FROM (
  SELECT 'refunds' AS component, coalesce(sum(refund_amount), 0)::DECIMAL(22,2) AS amount FROM return_requests
    WHERE status <> 'rejected'
  UNION ALL SELECT 'restocking', coalesce(sum(restocking_cost), 0)::DECIMAL(22,2) FROM return_requests
    WHERE status <> 'rejected'
  UNION ALL SELECT 'shipping', coalesce(sum(return_shipping_cost), 0)::DECIMAL(22,2) FROM return_requests
    WHERE status <> 'rejected'
  UNION ALL SELECT 'total', (coalesce(sum(refund_amount), 0) + coalesce(sum(restocking_cost), 0)
                             + coalesce(sum(return_shipping_cost), 0))::DECIMAL(22,2) FROM return_requests
    WHERE status <> 'rejected')""",
    "refund_sla": """
SELECT count(*) AS refunds, count_if(done) AS completed, avg(d) FILTER (WHERE done)::DOUBLE AS avg_days,
       (100.0 * count_if(done AND d <= 14) / nullif(count_if(done), 0))::DOUBLE AS within_sla_share,
       max(d)::INT AS slowest_days
FROM (SELECT refund_completed_at IS NOT NULL AS done,
             floor((epoch_us(coalesce(refund_completed_at, TIMESTAMP '2026-01-01')) - epoch_us(refund_initiated_at))
                   / 86400000000) AS d
      FROM return_requests WHERE refund_initiated_at IS NOT NULL)""",
    "tier_distribution": """
SELECT loyalty.tier AS tier,
       CASE loyalty.tier WHEN 'Platinum' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 3 WHEN 'Bronze' THEN 4 END::INT
         AS tier_order,
       count(*) AS members,
       round(100.0 * count(*) / (SELECT count(*) FROM shoppers WHERE loyalty IS NOT NULL), 2)::DECIMAL(5,2) AS share,
       (SELECT count(*) FROM shoppers WHERE loyalty IS NOT NULL) AS total_members
FROM shoppers WHERE loyalty IS NOT NULL GROUP BY loyalty.tier""",
    "tier_points": """
SELECT loyalty.tier AS tier, count(*) AS members, min(loyalty.points_balance) AS min_balance,
       max(loyalty.points_balance) AS max_balance, round(avg(loyalty.points_balance::DECIMAL(20,0)), 0)::BIGINT
         AS avg_balance,
       min(loyalty.points_earned_lifetime) AS min_lifetime, max(loyalty.points_earned_lifetime) AS max_lifetime,
       round(avg(loyalty.points_earned_lifetime::DECIMAL(20,0)), 0)::BIGINT AS avg_lifetime
FROM shoppers WHERE loyalty IS NOT NULL GROUP BY loyalty.tier""",
    "membership_coverage": """
SELECT count_if(loyalty IS NOT NULL) AS member_records,
       count(DISTINCT customer_id) FILTER (WHERE loyalty IS NOT NULL) AS distinct_members,
       count(*) AS all_customers,
       (100.0 * count(DISTINCT customer_id) FILTER (WHERE loyalty IS NOT NULL) / count(*))::DOUBLE AS coverage
FROM shoppers""",
    "tier_activity": """
SELECT loyalty.tier AS tier, count(*) AS active_members, min(loyalty.last_activity_date) AS earliest_activity,
       max(loyalty.last_activity_date) AS latest_activity
FROM shoppers WHERE loyalty.status = 'active' GROUP BY loyalty.tier""",
    "member_growth": """
SELECT year, month, new_members, sum(new_members) OVER (ORDER BY year, month)::BIGINT AS cumulative_members FROM (
  SELECT year(loyalty.join_date)::INT AS year, month(loyalty.join_date)::INT AS month, count(*) AS new_members
  FROM shoppers WHERE loyalty IS NOT NULL AND loyalty.join_date IS NOT NULL GROUP BY 1, 2)""",
    "loyalty_kpis": """
SELECT count(*) AS members, count_if(loyalty.status = 'active') AS active,
       coalesce(sum(loyalty.points_earned_lifetime), 0)::BIGINT AS points_issued,
       coalesce(sum(loyalty.points_redeemed), 0)::BIGINT AS points_redeemed,
       coalesce(100.0 * sum(loyalty.points_redeemed) / nullif(sum(loyalty.points_earned_lifetime), 0), 0)::DOUBLE
         AS redemption_rate
FROM shoppers WHERE loyalty IS NOT NULL""",
    "top_members": """
SELECT row_number() OVER (ORDER BY loyalty.points_balance DESC, loyalty.member_id)::INT AS rank,
       loyalty.member_id AS member_id, customer_id, loyalty.tier AS tier, loyalty.points_balance AS points_balance
FROM shoppers WHERE loyalty.points_balance IS NOT NULL
ORDER BY loyalty.points_balance DESC, loyalty.member_id LIMIT 5""",
    "points_activity": """
SELECT month, earned, redeemed, expired, net, sum(net) OVER (ORDER BY month)::BIGINT AS running_balance FROM (
  SELECT date_trunc('month', entry_ts)::DATE AS month,
         coalesce(sum(points) FILTER (WHERE kind = 'earned'), 0)::BIGINT AS earned,
         (-coalesce(sum(points) FILTER (WHERE kind = 'redeemed'), 0))::BIGINT AS redeemed,
         (-coalesce(sum(points) FILTER (WHERE kind = 'expired'), 0))::BIGINT AS expired,
         sum(points)::BIGINT AS net
  FROM (SELECT DISTINCT * FROM points_ledger) GROUP BY 1)""",
    "points_by_source": """
SELECT source, entries, points, (100.0 * points / sum(points) OVER ())::DOUBLE AS share FROM (
  SELECT coalesce(source, 'unknown') AS source, count(*) AS entries, sum(points)::BIGINT AS points
  FROM (SELECT DISTINCT * FROM points_ledger) WHERE kind = 'earned' GROUP BY 1)""",
    "tier_audit": """
SELECT loyalty.member_id AS member_id, customer_id, loyalty.tier AS tier, loyalty.points_balance AS points_balance,
       CASE WHEN loyalty.points_balance <= 5000 THEN 'Bronze' WHEN loyalty.points_balance <= 15000 THEN 'Silver'
            WHEN loyalty.points_balance <= 35000 THEN 'Gold' ELSE 'Platinum' END AS expected_tier,
       coalesce(loyalty.tier = (CASE WHEN loyalty.points_balance <= 5000 THEN 'Bronze'
            WHEN loyalty.points_balance <= 15000 THEN 'Silver' WHEN loyalty.points_balance <= 35000 THEN 'Gold'
            ELSE 'Platinum' END), FALSE) AS matches
FROM shoppers WHERE loyalty IS NOT NULL AND loyalty.points_balance IS NOT NULL""",
    "monthly_series": with_ctes(["monthly"], """
SELECT year, month, revenue, orders, customers, round_even(revenue::DOUBLE / orders, 2)::DOUBLE AS aov,
       'Q' || CAST(ceil(month / 3.0)::INT AS VARCHAR) AS quarter,
       CASE WHEN month <= 2 THEN 'Winter' WHEN month <= 5 THEN 'Spring' WHEN month <= 8 THEN 'Summer'
            WHEN month <= 10 THEN 'Fall' ELSE 'Holiday' END AS season
FROM monthly"""),
    "quarterly_performance": with_ctes(["valid"], """
, q AS (SELECT year(order_ts)::INT AS year, quarter(order_ts)::INT AS quarter, sum(total_amount)::DECIMAL(22,2) AS revenue,
              count(*) AS orders, count(DISTINCT customer_id) AS customers FROM valid GROUP BY 1, 2)
SELECT a.year, a.quarter, a.revenue, a.orders, a.customers,
       (100.0 * a.revenue / sum(a.revenue) OVER (PARTITION BY a.year))::DOUBLE AS share_of_year,
       (100.0 * (a.revenue - b.revenue) / nullif(b.revenue, 0))::DOUBLE AS growth
FROM q a LEFT JOIN q b ON b.year = a.year - 1 AND b.quarter = a.quarter"""),
    "regional_performance": with_ctes(["regional"], """
SELECT *, (100.0 * (revenue_2025 - revenue_2024) / nullif(revenue_2024, 0))::DOUBLE AS growth,
       CASE WHEN revenue_2024 = 0 THEN NULL
            WHEN 100.0 * (revenue_2025 - revenue_2024) / revenue_2024 >= 12 THEN 'excellent'
            WHEN 100.0 * (revenue_2025 - revenue_2024) / revenue_2024 >= 6 THEN 'good' ELSE 'fair' END AS performance
FROM regional"""),
    "revenue_intensity": with_ctes(["regional"], """
SELECT state, revenue, (revenue::DOUBLE / max(revenue) OVER ()) AS intensity,
       CASE WHEN revenue::DOUBLE / max(revenue) OVER () > 0.8 THEN 'very_high'
            WHEN revenue::DOUBLE / max(revenue) OVER () > 0.6 THEN 'high'
            WHEN revenue::DOUBLE / max(revenue) OVER () > 0.4 THEN 'medium' ELSE 'low' END AS band
FROM regional"""),
    "table_row_stats": """
SELECT * FROM (
  SELECT 'shoppers' AS table_name, 11 AS column_count, count(*) AS row_count FROM shoppers
  UNION ALL SELECT 'products', 13, count(*) FROM products
  UNION ALL SELECT 'web_orders', 11, count(*) FROM web_orders
  UNION ALL SELECT 'order_lines', 7, count(*) FROM order_lines
  UNION ALL SELECT 'payments', 25, count(*) FROM payments
  UNION ALL SELECT 'shipment_updates', 19, count(*) FROM shipment_updates
  UNION ALL SELECT 'return_requests', 16, count(*) FROM return_requests
  UNION ALL SELECT 'inventory_counts', 12, count(*) FROM inventory_counts
  UNION ALL SELECT 'stock_movements', 8, count(*) FROM stock_movements
  UNION ALL SELECT 'vendor_profiles', 21, count(*) FROM vendor_profiles
  UNION ALL SELECT 'campaign_days', 17, count(*) FROM campaign_days
  UNION ALL SELECT 'points_ledger', 7, count(*) FROM points_ledger) t
UNION ALL
SELECT 'TOTAL', NULL, (SELECT count(*) FROM shoppers) + (SELECT count(*) FROM products)
  + (SELECT count(*) FROM web_orders) + (SELECT count(*) FROM order_lines) + (SELECT count(*) FROM payments)
  + (SELECT count(*) FROM shipment_updates) + (SELECT count(*) FROM return_requests)
  + (SELECT count(*) FROM inventory_counts) + (SELECT count(*) FROM stock_movements)
  + (SELECT count(*) FROM vendor_profiles) + (SELECT count(*) FROM campaign_days) + (SELECT count(*) FROM points_ledger)""",
    "duplicate_key_audit": """
SELECT 'shoppers.email' AS key_column, email AS key_value, count(*) AS occurrences FROM shoppers
  WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'products.sku', sku, count(*) FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'products.name', name, count(*) FROM products WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'web_orders.order_id', CAST(order_id AS VARCHAR), count(*) FROM web_orders WHERE order_id IS NOT NULL
  GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_lines.order_item_id', CAST(order_item_id AS VARCHAR), count(*) FROM order_lines
  WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'payments.transaction_id', transaction_id, count(*) FROM payments WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id HAVING count(*) > 1""",
}


def _rfm_fix(sql: str) -> str:
    """Build the three-digit code from the scores (kept apart for readability above)."""
    return ("SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, "
            "CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM ("
            + sql + ")")


REFERENCE_SQL["rfm_scores"] = _rfm_fix(REFERENCE_SQL["rfm_scores"])

CTES["audited"] = f"""
s_rows AS (SELECT DISTINCT * FROM shoppers),
w_rows AS (SELECT DISTINCT * FROM web_orders WHERE coalesce({_t('order_date')} <> 'order_date', TRUE)),
p_rows AS (SELECT DISTINCT * FROM payments),
r_rows AS (SELECT DISTINCT * FROM return_requests),
v_rows AS (SELECT DISTINCT * FROM vendor_profiles)"""

CTES["contracts"] = """
contracts AS (
  SELECT contract.contract_id AS contract_id, vendor_id, vendor_name, contract.end_date AS end_date,
         datediff('day', DATE '2026-01-01', contract.end_date)::INT AS days_to_expiry,
         CASE WHEN contract.end_date IS NULL THEN 'active'
              WHEN datediff('day', DATE '2026-01-01', contract.end_date) < 0 THEN 'expired'
              WHEN datediff('day', DATE '2026-01-01', contract.end_date) < 30 THEN 'pending' ELSE 'active' END
           AS derived_status,
         contract.contract_value AS contract_value, contract.auto_renew AS auto_renew
  FROM vendor_profiles WHERE contract IS NOT NULL)"""

CTES["delivered"] = """
delivered AS (
  SELECT *, datediff('day', shipped_date::DATE, delivered_date::DATE) AS transit_days,
         delivered_date::DATE <= estimated_delivery_date AS on_time
  FROM current WHERE delivered_date IS NOT NULL)"""

CTES["product_issues"] = """
product_issues AS (
  SELECT product_id, sku, name, list_filter([
           CASE WHEN name IS NULL THEN 'Missing Name' END,
           CASE WHEN price IS NULL THEN 'Missing Price' WHEN price <= 0 THEN 'Invalid Price' END,
           CASE WHEN description IS NULL THEN 'Missing Description' END,
           CASE WHEN category IS NULL THEN 'Missing Category' END,
           CASE WHEN image_url IS NULL THEN 'Missing Image' END], lambda x: x IS NOT NULL) AS issues,
         CASE WHEN name IS NULL OR (price IS NOT NULL AND price <= 0) THEN 'critical'
              WHEN price IS NULL THEN 'high'
              WHEN description IS NULL THEN 'medium'
              WHEN category IS NULL THEN 'high'
              WHEN image_url IS NULL THEN 'medium' ELSE 'low' END AS severity
  FROM products)"""

CTES["customer_issues"] = """
customer_issues AS (
  SELECT customer_id, email,
         (email IS NULL)::INT + (email IS NOT NULL AND (position('@' IN email) = 0 OR position('.' IN email) = 0))::INT
         + (phone IS NULL)::INT + (phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) < 10)::INT
         + (address IS NULL)::INT AS issue_count
  FROM customers)"""

CTES["dup_groups"] = """
email_groups AS (
  SELECT email AS k, count(*) AS records, min(customer_id) AS representative_id,
         arg_min_null(name, customer_id) AS customer_name, email
  FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
name_groups AS (
  SELECT name AS k, count(*) AS records, min(customer_id) AS representative_id, name AS customer_name,
         arg_min_null(email, customer_id) AS email
  FROM customers WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
     AND name NOT IN (SELECT customer_name FROM email_groups WHERE customer_name IS NOT NULL)),
dup_groups AS (
  SELECT 'DUP-' || lpad(CAST(row_number() OVER (ORDER BY kind, records DESC, k) AS VARCHAR), 3, '0') AS group_id,
         kind, records, customer_name, email
  FROM (SELECT 0 AS kind, * FROM email_groups UNION ALL SELECT 1 AS kind, * FROM name_groups))"""

CTES["rfm"] = """
rfm_base AS (
  SELECT customer_id, floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(order_ts))) / 86400000000)::INT AS recency,
         count(*) AS frequency, sum(total_amount)::DECIMAL(22,2) AS monetary
  FROM orders WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY customer_id),
rfm_edges AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM rfm_base),
rfm AS (
  SELECT customer_id, monetary,
         6 - (1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT + (recency > r[4])::INT) AS r_score,
         1 + (monetary::DOUBLE > m[1])::INT + (monetary::DOUBLE > m[2])::INT + (monetary::DOUBLE > m[3])::INT
           + (monetary::DOUBLE > m[4])::INT AS m_score
  FROM rfm_base, rfm_edges)"""

NEEDS.update({"delivered": ["current"], "customer_issues": ["customers"], "dup_groups": ["customers"],
              "rfm": ["clean_orders"]})

_SEGMENT = ("CASE WHEN r_score = 5 AND m_score = 5 THEN 'Champions' WHEN r_score >= 4 THEN 'Loyal' "
            "WHEN r_score = 3 THEN 'Potential' WHEN r_score = 2 THEN 'At Risk' ELSE 'Lost' END")

REFERENCE_SQL.update({
    "rfm_segments": with_ctes(["rfm"], f"""
SELECT {_SEGMENT} AS segment, count(*) AS customers, sum(monetary)::DECIMAL(22,2) AS revenue FROM rfm GROUP BY 1"""),
    "customer_quality_kpis": with_ctes(["customer_issues", "dup_groups"], """
SELECT (SELECT count(*) FROM customers) AS customers,
       (SELECT count_if(issue_count = 0) FROM customer_issues) AS clean_customers,
       (100.0 * (SELECT count_if(issue_count = 0) FROM customer_issues) / (SELECT count(*) FROM customers))::DOUBLE
         AS quality_score,
       (SELECT count_if(email IS NULL OR position('@' IN email) = 0 OR position('.' IN email) = 0) FROM customers)
         AS email_issues,
       (SELECT count(*) FROM dup_groups) AS duplicate_groups,
       (SELECT coalesce(sum(records), 0) FROM dup_groups)::BIGINT AS duplicate_records"""),
    "address_audit": with_ctes(["customers"], """
SELECT state, customers, bad_zip, bad_state, po_box, missing_address, foreign_country, valid,
       (100.0 * valid / customers)::DOUBLE AS valid_share,
       CASE WHEN 100.0 * valid / customers >= 99 THEN 'excellent' WHEN 100.0 * valid / customers >= 98 THEN 'good'
            ELSE 'needs_attention' END AS band
FROM (SELECT state, count(*) AS customers, count_if(z) AS bad_zip, count_if(s) AS bad_state, count_if(p) AS po_box,
             count_if(m) AS missing_address, count_if(f) AS foreign_country,
             count_if(NOT (z OR s OR p OR m OR f)) AS valid
      FROM (SELECT state, zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') AS z,
                   state NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY',
                                 'LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND',
                                 'OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC') AS s,
                   coalesce(starts_with(lower(address), 'po box'), FALSE) AS p, address IS NULL AS m,
                   coalesce(country NOT IN ('USA', 'United States'), TRUE) AS f
            FROM customers WHERE state IS NOT NULL)
      GROUP BY state)"""),
    "product_quality_audit": with_ctes(["product_issues"], """
SELECT product_id, sku, name, issues, severity FROM product_issues WHERE len(issues) > 0"""),
    "product_duplicate_groups": """
WITH sku_groups AS (
  SELECT sku AS k, count(*) AS records, min(product_id) AS representative_id, arg_min_null(sku, product_id) AS sku,
         coalesce(arg_min_null(name, product_id), 'N/A') AS product_name,
         coalesce(arg_min_null(category, product_id), 'N/A') AS category
  FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1),
name_groups AS (
  SELECT name AS k, count(*) AS records, min(product_id) AS representative_id, arg_min_null(sku, product_id) AS sku,
         name AS product_name, coalesce(arg_min_null(category, product_id), 'N/A') AS category
  FROM products WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
     AND name NOT IN (SELECT product_name FROM sku_groups))
SELECT 'DUP-P' || lpad(CAST(row_number() OVER (ORDER BY kind, records DESC, k) AS VARCHAR), 3, '0') AS group_id,
       CASE WHEN kind = 0 THEN 'Exact SKU Match' ELSE 'Name Match' END AS match_type,
       CASE WHEN kind = 0 THEN 100 ELSE 95 END::INT AS confidence, records, sku, product_name, category,
       representative_id
FROM (SELECT 0 AS kind, * FROM sku_groups UNION ALL SELECT 1 AS kind, * FROM name_groups)""",
    "category_analysis": """
SELECT coalesce(category, 'Uncategorized') AS category, products, avg_price, (100.0 * passed / (5 * products))::DOUBLE
         AS completeness,
       CASE WHEN category IS NULL THEN 'No category assigned'
            WHEN greatest(d, i, p) = 0 THEN 'No issues'
            WHEN d = greatest(d, i, p) THEN 'Missing descriptions'
            WHEN i = greatest(d, i, p) THEN 'Missing images' ELSE 'Invalid prices' END AS top_issue
FROM (SELECT category, count(*) AS products, avg(price) FILTER (WHERE price > 0)::DOUBLE AS avg_price,
             sum((name IS NOT NULL)::INT + (description IS NOT NULL)::INT + coalesce(price > 0, FALSE)::INT
                 + (image_url IS NOT NULL)::INT + coalesce(stock_quantity > 0, FALSE)::INT) AS passed,
             count_if(description IS NULL) AS d, count_if(image_url IS NULL) AS i,
             count_if(price IS NULL OR price <= 0) AS p
      FROM products GROUP BY category)""",
    "price_band_validation": """
SELECT price_range, products, avg_margin,
       CASE WHEN avg_margin IS NULL THEN NULL WHEN avg_margin >= 40 THEN 'Healthy' WHEN avg_margin >= 30 THEN 'Good'
            WHEN avg_margin >= 20 THEN 'Fair' ELSE 'Needs Review' END AS status,
       CASE WHEN avg_margin IS NULL THEN NULL WHEN avg_margin >= 40 THEN 'Stable' WHEN avg_margin >= 30 THEN 'Growing'
            WHEN avg_margin >= 20 THEN 'Stable' ELSE 'Declining' END AS trend
FROM (SELECT CASE WHEN price < 25 THEN '$0 - $25' WHEN price < 50 THEN '$25 - $50' WHEN price < 100 THEN '$50 - $100'
                  WHEN price < 250 THEN '$100 - $250' ELSE '$250+' END AS price_range, count(*) AS products,
             avg(100.0 * (price - cost) / price) FILTER (WHERE cost IS NOT NULL AND price > 0)::DOUBLE AS avg_margin
      FROM products WHERE price >= 0 GROUP BY 1)
UNION ALL
SELECT 'Invalid/Missing', count(*), NULL::DOUBLE, 'Critical', 'Increasing' FROM products
WHERE price IS NULL OR price <= 0 HAVING count(*) > 0""",
    "order_kpis": with_ctes(["clean_orders", "lines"], """
, issues AS (
  SELECT o.order_id,
         CASE WHEN o.customer_id IS NULL THEN 'Orphaned Order'
              WHEN abs(coalesce(l.s, 0) - o.total_amount) > 0.01 THEN 'Price Mismatch'
              WHEN o.total_amount <= 0 THEN 'Invalid Total' END AS issue
  FROM orders o LEFT JOIN (SELECT order_id, sum(total_price) AS s FROM lines GROUP BY order_id) l USING (order_id))
SELECT count(*) AS orders, (100.0 * count_if(issue IS NULL) / count(*))::DOUBLE AS clean_share,
       count_if(issue = 'Orphaned Order') AS orphaned, count_if(issue = 'Price Mismatch') AS mismatches,
       (SELECT count_if(payment_status = 'unpaid' AND order_ts < TIMESTAMP '2025-12-30') FROM orders) AS overdue_unpaid
FROM issues"""),
    "order_shipping_view": with_ctes(["clean_orders", "current"], """
SELECT o.order_id, o.status, o.shipping_status, coalesce(s.carrier, 'Not Assigned') AS carrier,
       coalesce(s.tracking_number, 'Not Available') AS tracking_number
FROM orders o LEFT JOIN (SELECT order_id, arg_min_null(carrier, shipment_id) AS carrier,
                                arg_min_null(tracking_number, shipment_id) AS tracking_number
                         FROM current GROUP BY order_id) s USING (order_id)
WHERE coalesce(o.status <> 'cancelled', TRUE) OR s.carrier IS NOT NULL"""),
    "order_timeline_lookup": with_ctes(["clean_orders"], """
SELECT * FROM (
  SELECT 5000001::BIGINT AS order_id, 1 AS step, 'placed' AS event, (SELECT min(order_ts) FROM orders
    WHERE order_id = 5000001) AS event_ts
  UNION ALL SELECT 5000001, 2, 'paid', (SELECT min(payment_date) FROM payments WHERE order_id = 5000001
    AND status = 'completed')
  UNION ALL SELECT 5000001, 3, 'shipped', (SELECT min(shipped_date) FROM shipment_updates WHERE order_id = 5000001)
  UNION ALL SELECT 5000001, 4, 'delivered', (SELECT max(delivered_date) FROM shipment_updates
    WHERE order_id = 5000001))
WHERE event_ts IS NOT NULL"""),
    "filtered_orders": with_ctes(["clean_orders", "customers"], """
SELECT o.order_id, o.customer_id, c.name AS customer_name, o.order_ts, o.status, o.payment_status
FROM orders o LEFT JOIN customers c USING (customer_id)
WHERE o.order_ts >= TIMESTAMP '2025-10-03' AND o.status IN ('shipped', 'completed')
  AND (contains(lower(CAST(o.order_id AS VARCHAR)), 'guest') OR coalesce(contains(lower(c.name), 'guest'), FALSE)
       OR coalesce(contains(lower(CAST(o.customer_id AS VARCHAR)), 'guest'), FALSE))"""),
    "status_distributions": with_ctes(["clean_orders", "stock", "current"], """
SELECT 'order_status' AS distribution, status AS value, count(*) AS row_count FROM orders WHERE status IS NOT NULL
  GROUP BY status
UNION ALL SELECT 'stock_status', status, count(*) FROM stock WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'shipment_status', status, count(*) FROM current WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'return_status', status, count(*) FROM return_requests WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'payment_method', payment_method, count(*) FROM payments WHERE payment_method IS NOT NULL
  GROUP BY payment_method"""),
    "inventory_kpis": with_ctes(["stock"], """
SELECT count(*) AS skus, count_if(variance <> 0) AS mismatches,
       (100.0 * (count(*) - count_if(variance <> 0)) / count(*))::DOUBLE AS accuracy,
       abs(coalesce(sum(value_impact), 0))::DECIMAL(31,2) AS value_impact, coalesce(sum(variance), 0)::BIGINT AS net_variance,
       count_if(status = 'critical') AS critical, count_if(status = 'low') AS low, count_if(status = 'adequate') AS adequate,
       count_if(status = 'good') AS good, count_if(status = 'overstocked') AS overstocked,
       (100.0 * count_if(variance <> 0) / count(*))::DOUBLE AS variance_rate,
       (100.0 * count_if(status = 'critical') / count(*))::DOUBLE AS critical_rate
FROM stock"""),
    "low_stock_alerts": with_ctes(["stock", "clean_orders", "lines"], """
, sales AS (
  SELECT l.product_id, sum(l.quantity) / 30.0 AS daily
  FROM lines l JOIN (SELECT DISTINCT order_id FROM orders WHERE order_ts >= TIMESTAMP '2025-12-02'
                                                          AND order_ts < TIMESTAMP '2026-01-01') o USING (order_id)
  WHERE l.product_id IS NOT NULL GROUP BY l.product_id)
SELECT s.product_id, s.warehouse_id, s.stock, s.reorder_point, coalesce(d.daily, 0)::DOUBLE AS daily_avg_sales,
       CASE WHEN coalesce(d.daily, 0) = 0 THEN NULL ELSE greatest(1, floor(s.stock / d.daily)) END::BIGINT
         AS days_remaining,
       s.status AS severity,
       CASE WHEN s.status = 'critical' THEN 'Emergency reorder required' ELSE 'Place standard reorder' END
         AS suggested_action
FROM stock s LEFT JOIN sales d USING (product_id) WHERE s.status IN ('critical', 'low')"""),
    "warehouse_summary": with_ctes(["stock"], """
SELECT warehouse_id, warehouse_name, skus, units, utilization, accuracy, critical, low, critical + low AS attention,
       CASE WHEN utilization >= 90 THEN 'critical' WHEN utilization >= 75 THEN 'warning' ELSE 'normal' END
         AS utilization_band,
       CASE WHEN accuracy >= 80 THEN 'good' WHEN accuracy >= 60 THEN 'fair' ELSE 'poor' END AS accuracy_band
FROM (SELECT warehouse_id, max(warehouse_name) AS warehouse_name, count(*) AS skus, sum(stock)::BIGINT AS units,
             floor(100.0 * sum(stock) / max(warehouse_capacity))::BIGINT AS utilization,
             floor(100.0 * (count(*) - count_if(variance <> 0)) / count(*))::BIGINT AS accuracy,
             count_if(status = 'critical') AS critical, count_if(status = 'low') AS low
      FROM stock GROUP BY warehouse_id)"""),
    "top_mismatch_categories": with_ctes(["stock"], """
SELECT row_number() OVER (ORDER BY n DESC, category)::INT AS rank, category, n AS mismatches FROM (
  SELECT coalesce(category, 'Uncategorized') AS category, count(*) AS n FROM stock WHERE variance <> 0 GROUP BY 1)
ORDER BY n DESC, category LIMIT 5"""),
    "vendor_kpis": with_ctes(["contracts"], """
SELECT count(*) AS total, count_if(status = 'active') AS active, count_if(contact_name IS NULL) AS null_contacts,
       count_if(contact_phone IS NULL) AS null_phones,
       (100.0 * (count(*) - count_if(contact_name IS NULL) - count_if(contact_phone IS NULL)) / count(*))::DOUBLE
         AS data_quality_score,
       avg(rating)::DOUBLE AS avg_rating, avg(quality_score)::DOUBLE AS avg_quality,
       avg(on_time_delivery_pct)::DOUBLE AS avg_on_time,
       (SELECT count_if(derived_status = 'pending') FROM contracts) AS expiring_contracts
FROM vendor_profiles"""),
    "vendor_bands": """
SELECT 'rating' AS measure, CASE WHEN rating >= 4.5 THEN 'excellent' WHEN rating >= 3.5 THEN 'good'
                                 ELSE 'needs_improvement' END AS band, count(*) AS vendors
FROM vendor_profiles WHERE rating IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'on_time_delivery', CASE WHEN on_time_delivery_pct >= 95 THEN 'excellent' WHEN on_time_delivery_pct >= 85
                                THEN 'good' ELSE 'needs_improvement' END, count(*)
FROM vendor_profiles WHERE on_time_delivery_pct IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quality', CASE WHEN quality_score >= 95 THEN 'excellent' WHEN quality_score >= 85 THEN 'good'
                       ELSE 'needs_improvement' END, count(*)
FROM vendor_profiles WHERE quality_score IS NOT NULL GROUP BY 2""",
    "vendor_leaders": """
SELECT board, rank::INT AS rank, vendor_id, vendor_name, value FROM (
  SELECT 'top_rating' AS board, row_number() OVER (ORDER BY rating DESC, vendor_id) AS rank, vendor_id, vendor_name,
         rating::DOUBLE AS value FROM vendor_profiles WHERE rating IS NOT NULL
  UNION ALL
  SELECT 'worst_rating', row_number() OVER (ORDER BY rating, vendor_id), vendor_id, vendor_name, rating::DOUBLE
  FROM vendor_profiles WHERE rating < 3.5
  UNION ALL
  SELECT 'top_on_time', row_number() OVER (ORDER BY on_time_delivery_pct DESC, vendor_id), vendor_id, vendor_name,
         on_time_delivery_pct::DOUBLE FROM vendor_profiles WHERE on_time_delivery_pct IS NOT NULL
  UNION ALL
  SELECT 'top_quality', row_number() OVER (ORDER BY quality_score DESC, vendor_id), vendor_id, vendor_name,
         quality_score::DOUBLE FROM vendor_profiles WHERE quality_score IS NOT NULL)
WHERE rank <= CASE WHEN board IN ('top_rating', 'worst_rating') THEN 5 ELSE 10 END""",
    "contract_summary": with_ctes(["contracts"], """
SELECT count_if(derived_status = 'active') AS active, count_if(derived_status = 'pending') AS pending,
       count_if(derived_status = 'expired') AS expired, coalesce(sum(contract_value), 0)::DECIMAL(22,2) AS total_value,
       count_if(auto_renew) AS auto_renew FROM contracts"""),
    "expiring_contracts": with_ctes(["contracts"], """
SELECT row_number() OVER (ORDER BY days_to_expiry, contract_id)::INT AS position, contract_id, vendor_id, vendor_name,
       days_to_expiry, CASE WHEN days_to_expiry < 7 THEN 'URGENT' ELSE 'SOON' END AS urgency
FROM contracts WHERE derived_status = 'pending'"""),
    "vendor_scorecard": """
SELECT vendor_id, score AS overall_score,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 95 THEN 'Excellent' WHEN score >= 85 THEN 'Good'
            WHEN score >= 75 THEN 'Fair' ELSE 'Poor' END AS grade,
       CASE WHEN on_time_delivery_pct IS NULL THEN NULL WHEN on_time_delivery_pct >= 95 THEN 'green'
            WHEN on_time_delivery_pct >= 85 THEN 'amber' ELSE 'red' END AS delivery_light,
       CASE WHEN quality_score IS NULL THEN NULL WHEN quality_score >= 95 THEN 'green'
            WHEN quality_score >= 85 THEN 'amber' ELSE 'red' END AS quality_light,
       CASE WHEN fill_rate_pct IS NULL THEN NULL WHEN fill_rate_pct >= 95 THEN 'green'
            WHEN fill_rate_pct >= 85 THEN 'amber' ELSE 'red' END AS fill_light,
       CASE WHEN return_rate_pct IS NULL THEN NULL WHEN return_rate_pct <= 2 THEN 'green'
            WHEN return_rate_pct <= 4 THEN 'amber' ELSE 'red' END AS returns_light,
       CASE WHEN defect_rate_pct IS NULL THEN NULL WHEN defect_rate_pct <= 1 THEN 'green'
            WHEN defect_rate_pct <= 3 THEN 'amber' ELSE 'red' END AS defects_light,
       CASE WHEN cost_variance_pct IS NULL THEN NULL WHEN cost_variance_pct <= 3 THEN 'green'
            WHEN cost_variance_pct <= 6 THEN 'amber' ELSE 'red' END AS cost_light,
       CASE WHEN innovation_score IS NULL THEN NULL WHEN innovation_score >= 90 THEN 'green'
            WHEN innovation_score >= 80 THEN 'amber' ELSE 'red' END AS innovation_light
FROM (SELECT *, floor((on_time_delivery_pct::DOUBLE + quality_score::DOUBLE + fill_rate_pct + (100 - return_rate_pct)
                       + (100 - defect_rate_pct)) / 5)::INT AS score FROM vendor_profiles)""",
    "vendor_filtered_catalog": """
SELECT p.product_id, p.sku, p.name, p.vendor_id, v.vendor_name
FROM products p JOIN (SELECT DISTINCT ON (vendor_id) vendor_id, vendor_name FROM vendor_profiles
                      WHERE status = 'active' AND rating >= 4.0) v USING (vendor_id)""",
})

REFERENCE_SQL.update({
    "campaign_performance_summary": with_ctes(["rates"], """
SELECT count_if(status = 'active') AS active_campaigns, coalesce(sum(spent), 0)::DECIMAL(22,2) AS total_spend,
       coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
       coalesce(avg(roi) FILTER (WHERE roi > 0), 0)::DOUBLE AS avg_roi,
       coalesce(avg(ctr) FILTER (WHERE ctr > 0), 0)::DOUBLE AS avg_ctr,
       coalesce(avg(cvr) FILTER (WHERE cvr > 0), 0)::DOUBLE AS avg_cvr,
       coalesce(sum(spent) / nullif(sum(conversions), 0), 0)::DOUBLE AS cpa
FROM rated"""),
    "campaign_roi_analysis": with_ctes(["rates"], """
SELECT campaign_id, campaign_name, spent, revenue, (revenue - spent)::DECIMAL(23,2) AS profit, roi,
       coalesce(revenue / nullif(spent, 0), 0)::DOUBLE AS roas,
       coalesce(100.0 * (revenue - spent) / nullif(revenue, 0), 0)::DOUBLE AS margin
FROM rated WHERE status IN ('active', 'completed')"""),
    "campaign_totals": """
WITH d AS (SELECT DISTINCT * FROM campaign_days),
t AS (
  SELECT 'impressions' AS metric, sum(impressions) FILTER (WHERE year(day) = 2025) AS v,
         sum(impressions) FILTER (WHERE year(day) = 2024) AS g FROM d
  UNION ALL SELECT 'clicks', sum(clicks) FILTER (WHERE year(day) = 2025), sum(clicks) FILTER (WHERE year(day) = 2024)
  FROM d
  UNION ALL SELECT 'conversions', sum(conversions) FILTER (WHERE year(day) = 2025),
                   sum(conversions) FILTER (WHERE year(day) = 2024) FROM d
  UNION ALL SELECT 'revenue', sum(revenue) FILTER (WHERE year(day) = 2025), sum(revenue) FILTER (WHERE year(day) = 2024)
  FROM d)
SELECT metric, coalesce(v, 0)::DOUBLE AS value, coalesce(g, 0)::DOUBLE AS target,
       (100.0 * v / nullif(g, 0))::DOUBLE AS progress,
       CASE WHEN coalesce(g, 0) = 0 THEN NULL WHEN 100.0 * coalesce(v, 0) / g >= 110 THEN 'ahead'
            WHEN 100.0 * coalesce(v, 0) / g >= 90 THEN 'on_track' ELSE 'behind' END AS band
FROM t""",
    "roi_histogram": with_ctes(["rates"], """
, a AS (SELECT roi FROM rated WHERE status IN ('active', 'completed')),
b AS (SELECT min(roi) AS lo, max(roi) AS hi, (max(roi) - min(roi)) / 20 AS w FROM a),
binned AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(20, 1 + floor((roi - lo) / w)) END::INT AS bin FROM a, b)
SELECT g.bin::INT AS bin, (b.lo + (g.bin - 1) * b.w)::DOUBLE AS lower, (b.lo + g.bin * b.w)::DOUBLE AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS campaigns
FROM range(1, 21) g(bin), b"""),
    "ab_test_summary": """
WITH v AS (
  SELECT test_name, variant, coalesce(100.0 * sum(conversions) / nullif(sum(clicks), 0), 0)::DOUBLE AS cvr
  FROM (SELECT DISTINCT * FROM campaign_days WHERE test_name IS NOT NULL AND variant IS NOT NULL)
  GROUP BY test_name, variant),
w AS (SELECT test_name, variant AS winner, cvr AS winner_cvr FROM v
      QUALIFY row_number() OVER (PARTITION BY test_name ORDER BY cvr DESC, variant) = 1),
l AS (SELECT test_name, variant AS loser, cvr AS loser_cvr FROM v
      QUALIFY row_number() OVER (PARTITION BY test_name ORDER BY cvr, variant DESC) = 1)
SELECT test_name, (SELECT count(*) FROM v WHERE v.test_name = w.test_name) AS variants, winner, winner_cvr, loser,
       loser_cvr, (100.0 * (winner_cvr - loser_cvr) / nullif(loser_cvr, 0))::DOUBLE AS lift
FROM w JOIN l USING (test_name)""",
    "recent_blocks": """
SELECT position::INT AS position, payment_id, order_id, amount, risk_score,
       CASE WHEN m < 60 THEN m WHEN m < 1440 THEN floor(m / 60) ELSE floor(m / 1440) END::BIGINT AS age,
       CASE WHEN m < 60 THEN 'min' WHEN m < 1440 THEN 'hours' ELSE 'days' END AS age_unit,
       coalesce(indicators[1], 'Fraud detected') AS first_indicator
FROM (SELECT *, row_number() OVER (ORDER BY payment_date DESC, payment_id DESC) AS position,
             floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(payment_date)) / 60000000) AS m
      FROM payments WHERE risk_status = 'blocked')
WHERE position <= 5""",
    "payment_method_leaders": """
WITH s AS (SELECT payment_method, count(*) AS n, sum(amount) AS volume,
                  (100.0 * count_if(status = 'completed') / count(*))::DOUBLE AS success_rate
           FROM payments GROUP BY payment_method)
SELECT row_number() OVER (ORDER BY success_rate DESC, payment_method)::INT AS rank, payment_method, success_rate,
       row_number() OVER (ORDER BY success_rate DESC, payment_method) = 1 AS best_success,
       row_number() OVER (ORDER BY volume DESC, payment_method) = 1 AS best_volume,
       row_number() OVER (ORDER BY n DESC, payment_method) = 1 AS best_count,
       avg(success_rate) OVER () AS mean_success
FROM s""",
    "payment_retry_recovery": """
WITH f AS (SELECT order_id, count(*) AS failed_attempts, min(payment_date) AS first_failure FROM payments
           WHERE status = 'failed' AND order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT f.order_id, min(p.payment_date) AS done FROM f JOIN payments p ON p.order_id = f.order_id
      AND p.status = 'completed' AND p.payment_date > f.first_failure GROUP BY f.order_id)
SELECT f.order_id, f.failed_attempts, f.first_failure, r.done IS NOT NULL AS recovered,
       floor((epoch_us(r.done) - epoch_us(f.first_failure)) / 60000000)::BIGINT AS recovery_minutes
FROM f LEFT JOIN r USING (order_id)""",
    "return_kpis": with_ctes(["clean_orders"], """
SELECT (SELECT count(*) FROM return_requests) AS returns, (SELECT count(*) FROM orders) AS orders,
       (100.0 * (SELECT count(*) FROM return_requests) / (SELECT count(*) FROM orders))::DOUBLE AS return_rate,
       (SELECT coalesce(sum(refund_amount), 0) FROM return_requests)::DECIMAL(20,2) AS refund_amount,
       (SELECT count_if(status = 'rejected') FROM return_requests) AS rejected"""),
    "return_reasons": """
SELECT reason, n AS returns, (100.0 * n / sum(n) OVER ())::DOUBLE AS share, refund_amount, cur AS current_returns,
       prev AS previous_returns, (100.0 * (cur - prev) / nullif(prev, 0))::DOUBLE AS change_pct
FROM (SELECT coalesce(nullif(lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS reason,
             count(*) AS n, coalesce(sum(refund_amount), 0)::DECIMAL(20,2) AS refund_amount,
             count_if(return_date >= DATE '2025-10-03' AND return_date < DATE '2026-01-01') AS cur,
             count_if(return_date >= DATE '2025-07-05' AND return_date < DATE '2025-10-03') AS prev
      FROM return_requests GROUP BY 1)""",
    "top_returned_products": """
WITH r AS (SELECT product_id, count(*) AS n,
                  coalesce(sum(refund_amount) FILTER (WHERE status = 'completed'), 0)::DECIMAL(20,2) AS refunded
           FROM return_requests GROUP BY product_id),
top AS (SELECT *, row_number() OVER (ORDER BY n DESC, product_id) AS rank FROM r QUALIFY rank <= 5),
sold AS (SELECT product_id, count(*) AS lines_sold FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id)
SELECT top.rank::INT AS rank, top.product_id, p.name, top.n AS returns, coalesce(s.lines_sold, 0) AS lines_sold,
       (top.n / nullif(s.lines_sold, 0))::DOUBLE AS return_ratio, top.refunded
FROM top LEFT JOIN sold s USING (product_id)
LEFT JOIN (SELECT DISTINCT ON (product_id) product_id, name FROM products) p USING (product_id)""",
    "return_trend": with_ctes(["clean_orders"], """
SELECT month, coalesce(o.n, 0) AS orders, coalesce(r.n, 0) AS returns, (100.0 * r.n / nullif(o.n, 0))::DOUBLE
         AS return_rate,
       coalesce(r.refunds, 0)::DECIMAL(20,2) AS refunds
FROM (SELECT date_trunc('month', order_ts)::DATE AS month, count(*) AS n FROM orders GROUP BY 1) o
FULL OUTER JOIN (SELECT date_trunc('month', return_date)::DATE AS month, count(*) AS n, sum(refund_amount) AS refunds
                 FROM return_requests GROUP BY 1) r USING (month)"""),
    "delivery_times": with_ctes(["delivered"], """
SELECT 'carrier' AS dimension, coalesce(carrier, 'Unknown') AS value, count(*) AS delivered,
       avg(transit_days)::DOUBLE AS avg_days, min(transit_days)::INT AS min_days, max(transit_days)::INT AS max_days,
       (100.0 * count_if(on_time) / nullif(count(estimated_delivery_date), 0))::DOUBLE AS on_time_share
FROM delivered GROUP BY 2
UNION ALL
SELECT 'destination_state', destination_state, count(*), avg(transit_days), min(transit_days), max(transit_days),
       100.0 * count_if(on_time) / nullif(count(estimated_delivery_date), 0)
FROM delivered GROUP BY 2"""),
    "delivery_time_histogram": with_ctes(["delivered"], """
SELECT b.bucket, count(d.transit_days) AS shipments,
       coalesce(100.0 * count(d.transit_days) / nullif((SELECT count(*) FROM delivered), 0), 0)::DOUBLE AS share
FROM (VALUES ('1-2'), ('3-4'), ('5-6'), ('7+')) b(bucket)
LEFT JOIN (SELECT transit_days, CASE WHEN transit_days <= 2 THEN '1-2' WHEN transit_days <= 4 THEN '3-4'
                                     WHEN transit_days <= 6 THEN '5-6' ELSE '7+' END AS bucket FROM delivered) d
  USING (bucket)
GROUP BY b.bucket"""),
    "shipping_cost_breakdown": with_ctes(["current"], """
SELECT 'zone' AS dimension, CAST(zone AS VARCHAR) AS value, count(*) AS shipments,
       sum(shipping_cost)::DECIMAL(20,2) AS total_cost, (sum(shipping_cost) / count(*))::DOUBLE AS avg_cost,
       (sum(shipping_cost) / nullif(sum(miles), 0))::DOUBLE AS cost_per_mile,
       sum(base_cost)::DECIMAL(20,2) AS base_total, sum(fuel_cost)::DECIMAL(20,2) AS fuel_total,
       sum(insurance_cost)::DECIMAL(20,2) AS insurance_total, sum(handling_cost)::DECIMAL(20,2) AS handling_total
FROM current GROUP BY 2
UNION ALL
SELECT 'carrier', coalesce(carrier, 'Unknown'), count(*), sum(shipping_cost), sum(shipping_cost) / count(*),
       sum(shipping_cost) / nullif(sum(miles), 0), sum(base_cost), sum(fuel_cost), sum(insurance_cost),
       sum(handling_cost)
FROM current GROUP BY 2"""),
    "carrier_scorecard": with_ctes(["delivered"], """
, per AS (
  SELECT c.carrier, count(*) AS shipments, (sum(c.shipping_cost) / count(*))::DOUBLE AS avg_cost,
         count_if(c.had_issue) + count_if(NOT c.address_validated) AS issues
  FROM current c WHERE c.carrier IS NOT NULL GROUP BY c.carrier),
ot AS (SELECT carrier, (100.0 * count_if(on_time) / nullif(count(estimated_delivery_date), 0))::DOUBLE AS on_time_share
       FROM delivered WHERE carrier IS NOT NULL GROUP BY carrier)
SELECT per.carrier, shipments, on_time_share, avg_cost, issues,
       CASE WHEN on_time_share >= 94 THEN 'excellent' ELSE 'good' END AS rating,
       row_number() OVER (ORDER BY on_time_share DESC NULLS LAST, per.carrier) = 1 AS best_on_time,
       row_number() OVER (ORDER BY issues, per.carrier) = 1 AS fewest_issues,
       row_number() OVER (ORDER BY avg_cost NULLS LAST, per.carrier) = 1 AS lowest_cost
FROM per LEFT JOIN ot USING (carrier)"""),
    "tier_movement": """
WITH c AS (SELECT entry_ts, CASE new_tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                                          WHEN 'Platinum' THEN 4 END AS r,
                  lag(CASE new_tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
                                    WHEN 'Platinum' THEN 4 END) OVER (PARTITION BY member_id ORDER BY entry_ts, entry_id)
                    AS prev
           FROM (SELECT DISTINCT * FROM points_ledger WHERE kind = 'tier_change')),
p AS (SELECT * FROM (VALUES ('last_30_days', TIMESTAMP '2025-12-02'), ('last_60_days', TIMESTAMP '2025-11-02'),
                            ('last_90_days', TIMESTAMP '2025-10-03'), ('year_to_date', TIMESTAMP '2025-01-01'))
      t(period, start))
SELECT period, count_if(entry_ts >= start AND r > prev) AS upgrades, count_if(entry_ts >= start AND r < prev)
         AS downgrades,
       count_if(entry_ts >= start AND r > prev) - count_if(entry_ts >= start AND r < prev) AS net
FROM p, c GROUP BY period""",
    "member_uplift": with_ctes(["clean_orders", "customers"], """
SELECT cohort, count(*) AS customers, count_if(n > 0) AS ordering_customers, coalesce(sum(n), 0)::BIGINT AS orders,
       (sum(spend) / nullif(sum(n), 0))::DOUBLE AS aov, (sum(n) / nullif(count_if(n > 0), 0))::DOUBLE
         AS orders_per_customer,
       (sum(spend) / nullif(count_if(n > 0), 0))::DOUBLE AS spend_per_customer,
       (100.0 * coalesce(sum(r), 0) / nullif(sum(n), 0))::DOUBLE AS return_rate
FROM (SELECT CASE WHEN c.is_member THEN 'member' ELSE 'non_member' END AS cohort, o.n, o.spend, rr.r
      FROM customers c
      LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS spend FROM orders
                 WHERE total_amount IS NOT NULL GROUP BY customer_id) o USING (customer_id)
      LEFT JOIN (SELECT customer_id, count(*) AS r FROM return_requests GROUP BY customer_id) rr USING (customer_id))
GROUP BY cohort"""),
    "yoy_total": with_ctes(["monthly"], """
, m AS (SELECT *, round_even(revenue::DOUBLE / orders, 2) AS aov FROM monthly),
t AS (SELECT 'revenue' AS metric, sum(revenue) FILTER (WHERE year = 2025)::DOUBLE AS c,
             sum(revenue) FILTER (WHERE year = 2024)::DOUBLE AS p FROM m
      UNION ALL SELECT 'orders', sum(orders) FILTER (WHERE year = 2025), sum(orders) FILTER (WHERE year = 2024) FROM m
      UNION ALL SELECT 'customers', sum(customers) FILTER (WHERE year = 2025), sum(customers) FILTER (WHERE year = 2024)
      FROM m
      UNION ALL SELECT 'aov', avg(aov) FILTER (WHERE year = 2025), avg(aov) FILTER (WHERE year = 2024) FROM m)
SELECT metric, coalesce(c, 0)::DOUBLE AS current_value, coalesce(p, 0)::DOUBLE AS previous_value,
       (coalesce(c, 0) - coalesce(p, 0))::DOUBLE AS difference,
       CASE WHEN coalesce(p, 0) <= 0 THEN 0 ELSE 100.0 * (coalesce(c, 0) - p) / p END::DOUBLE AS growth
FROM t"""),
    "yoy_by_month": with_ctes(["monthly"], """
SELECT g.month::INT AS month, a.revenue AS revenue_2025, b.revenue AS revenue_2024,
       round_even(100.0 * (a.revenue - b.revenue) / nullif(b.revenue, 0), 1)::DOUBLE AS growth
FROM range(1, 13) g(month) LEFT JOIN monthly a ON a.year = 2025 AND a.month = g.month
LEFT JOIN monthly b ON b.year = 2024 AND b.month = g.month"""),
    "seasonal_variability": with_ctes(["monthly"], """
, m AS (SELECT make_date(year, month, 1) AS d, revenue::DOUBLE AS revenue, orders::DOUBLE AS orders FROM monthly)
SELECT 'revenue' AS metric, max(revenue) AS peak, arg_min(d, (-revenue, d)) AS peak_month, min(revenue) AS trough,
       arg_min(d, (revenue, d)) AS trough_month,
       CASE WHEN avg(revenue) = 0 THEN 0 ELSE 100.0 * stddev_samp(revenue) / avg(revenue) END AS variability FROM m
UNION ALL
SELECT 'orders', max(orders), arg_min(d, (-orders, d)), min(orders), arg_min(d, (orders, d)),
       CASE WHEN avg(orders) = 0 THEN 0 ELSE 100.0 * stddev_samp(orders) / avg(orders) END FROM m"""),
    "holiday_performance": with_ctes(["valid"], """
, h AS (SELECT * FROM (VALUES ('new_year', 101, 103), ('valentines', 210, 214), ('back_to_school', 801, 831),
                              ('black_friday', 1124, 1130), ('holiday_season', 1201, 1224)) t(holiday, lo, hi)),
y AS (SELECT year(order_ts)::INT AS year, sum(total_amount) AS total FROM valid GROUP BY 1),
per AS (SELECT h.holiday, year(v.order_ts)::INT AS year, sum(v.total_amount) AS revenue, count(*) AS orders
        FROM valid v JOIN h ON month(v.order_ts) * 100 + day(v.order_ts) BETWEEN h.lo AND h.hi GROUP BY 1, 2),
grid AS (SELECT holiday, year FROM h, (VALUES (2023), (2024), (2025)) t(year))
SELECT g.holiday, g.year, coalesce(p.revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(p.orders, 0)::BIGINT AS orders,
       (p.revenue / nullif(p.orders, 0))::DOUBLE AS aov,
       (100.0 * (coalesce(p.revenue, 0) - coalesce(q.revenue, 0)) / nullif(coalesce(q.revenue, 0), 0))::DOUBLE
         AS growth,
       (100.0 * coalesce(p.revenue, 0) / nullif(y.total, 0))::DOUBLE AS share_of_year
FROM grid g LEFT JOIN per p USING (holiday, year)
LEFT JOIN per q ON q.holiday = g.holiday AND q.year = g.year - 1
LEFT JOIN y ON y.year = g.year"""),
})

_NOT_HEADER = f"coalesce({_t('order_date')} <> 'order_date', TRUE)"

REFERENCE_SQL.update({
    "ingest_web_orders": with_ctes(["clean_orders"], "SELECT * FROM orders"),
    "order_quarantine": with_ctes(["clean_orders"], """
SELECT DISTINCT w.order_id, w.customer_id, w.order_date, w.status, w.total_amount, w.ingested_at,
       CASE WHEN w.order_id IS NULL THEN 'missing_order_id' ELSE 'bad_order_date' END AS reason
FROM (SELECT order_id, customer_id, od AS order_date, status, total_amount, ingested_at, order_ts FROM clean_orders) w
WHERE w.order_id IS NULL OR w.order_ts IS NULL"""),
    "ingest_shoppers": with_ctes(["customers"], "SELECT * FROM customers"),
    "ingest_order_lines": with_ctes(["clean_orders", "lines"], """
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount, l.total_price,
       (l.quantity * l.unit_price - coalesce(l.discount, 0))::DECIMAL(22,2) AS expected_total,
       l.order_id IN (SELECT order_id FROM orders) AS known_order,
       coalesce(l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL), FALSE) AS known_product,
       l.total_price = l.quantity * l.unit_price - coalesce(l.discount, 0) AS price_rule_ok
FROM lines l"""),
    "shipment_status_upsert": with_ctes(["current"], "SELECT * EXCLUDE (had_issue, had_delay) FROM current"),
    "orphan_key_audit": f"""
WITH w AS (SELECT DISTINCT * FROM web_orders WHERE {_NOT_HEADER}),
s AS (SELECT DISTINCT * FROM shoppers), l AS (SELECT DISTINCT * FROM order_lines), p AS (SELECT DISTINCT * FROM products),
pay AS (SELECT DISTINCT * FROM payments), su AS (SELECT DISTINCT * FROM shipment_updates),
r AS (SELECT DISTINCT * FROM return_requests), m AS (SELECT DISTINCT * FROM stock_movements),
v AS (SELECT DISTINCT * FROM vendor_profiles), pl AS (SELECT DISTINCT * FROM points_ledger),
refs AS (
  SELECT 'web_orders.customer_id' AS child_column, 'shoppers.customer_id' AS parent_column, count(*) AS child_rows,
         count_if(customer_id IS NULL) AS null_keys,
         count_if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM s
                                                                   WHERE customer_id IS NOT NULL)) AS dangling_keys
  FROM w
  UNION ALL SELECT 'order_lines.order_id', 'web_orders.order_id', count(*), count_if(order_id IS NULL),
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM w WHERE order_id IS NOT NULL)) FROM l
  UNION ALL SELECT 'payments.order_id', 'web_orders.order_id', count(*), count_if(order_id IS NULL),
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM w WHERE order_id IS NOT NULL)) FROM pay
  UNION ALL SELECT 'shipment_updates.order_id', 'web_orders.order_id', count(*), count_if(order_id IS NULL),
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM w WHERE order_id IS NOT NULL)) FROM su
  UNION ALL SELECT 'return_requests.order_id', 'web_orders.order_id', count(*), count_if(order_id IS NULL),
         count_if(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM w WHERE order_id IS NOT NULL)) FROM r
  UNION ALL SELECT 'order_lines.product_id', 'products.product_id', count(*), count_if(product_id IS NULL),
         count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL))
  FROM l
  UNION ALL SELECT 'return_requests.product_id', 'products.product_id', count(*), count_if(product_id IS NULL),
         count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL))
  FROM r
  UNION ALL SELECT 'stock_movements.product_id', 'products.product_id', count(*), count_if(product_id IS NULL),
         count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL))
  FROM m
  UNION ALL SELECT 'products.vendor_id', 'vendor_profiles.vendor_id', count(*), count_if(vendor_id IS NULL),
         count_if(vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM v WHERE vendor_id IS NOT NULL)) FROM p
  UNION ALL SELECT 'points_ledger.member_id', 'shoppers.loyalty.member_id', count(*), count_if(member_id IS NULL),
         count_if(member_id IS NOT NULL AND member_id NOT IN (SELECT loyalty.member_id FROM s
                                                               WHERE loyalty.member_id IS NOT NULL)) FROM pl)
SELECT * FROM refs""",
    "constraint_audit": with_ctes(["audited"], """
SELECT 'shoppers' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS rows_checked,
       count_if(name IS NULL) AS violations FROM s_rows
UNION ALL SELECT 'shoppers', 'email', 'not_null', count(*), count_if(email IS NULL) FROM s_rows
UNION ALL SELECT 'web_orders', 'customer_id', 'not_null', count(*), count_if(customer_id IS NULL) FROM w_rows
UNION ALL SELECT 'web_orders', 'order_date', 'not_null', count(*), count_if(order_date IS NULL) FROM w_rows
UNION ALL SELECT 'web_orders', 'total_amount', 'not_null', count(*), count_if(total_amount IS NULL) FROM w_rows
UNION ALL SELECT 'web_orders', 'status', 'enum', count(*),
  count_if(status NOT IN ('pending', 'processing', 'shipped', 'completed', 'cancelled')) FROM w_rows
UNION ALL SELECT 'web_orders', 'payment_status', 'enum', count(*),
  count_if(payment_status NOT IN ('unpaid', 'paid', 'failed', 'refunded', 'partial')) FROM w_rows
UNION ALL SELECT 'web_orders', 'shipping_status', 'enum', count(*),
  count_if(shipping_status NOT IN ('pending', 'processing', 'shipped', 'in_transit', 'delivered', 'exception'))
  FROM w_rows
UNION ALL SELECT 'payments', 'status', 'enum', count(*),
  count_if(status NOT IN ('pending', 'completed', 'failed', 'refunded', 'cancelled')) FROM p_rows
UNION ALL SELECT 'return_requests', 'status', 'enum', count(*),
  count_if(status NOT IN ('pending', 'approved', 'processing', 'completed', 'rejected')) FROM r_rows
UNION ALL SELECT 'vendor_profiles', 'rating', 'range', count(*), count_if(NOT rating BETWEEN 1 AND 5) FROM v_rows"""),
    "quality_gate": with_ctes(["audited"], """
, g AS (
  SELECT 'shoppers' AS table_name, count(*) AS row_count, count_if(name IS NULL OR email IS NULL) AS bad_rows,
         sum(11 - (customer_id IS NULL)::INT - (name IS NULL)::INT - (email IS NULL)::INT - (phone IS NULL)::INT
             - (address IS NULL)::INT - (city IS NULL)::INT - (state IS NULL)::INT - (zip_code IS NULL)::INT
             - (country IS NULL)::INT - (registration_date IS NULL)::INT - (loyalty IS NULL)::INT) / (11.0 * count(*))
           AS completeness FROM s_rows
  UNION ALL
  SELECT 'web_orders', count(*),
         count_if(customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL
                  OR status NOT IN ('pending', 'processing', 'shipped', 'completed', 'cancelled')
                  OR payment_status NOT IN ('unpaid', 'paid', 'failed', 'refunded', 'partial')
                  OR shipping_status NOT IN ('pending', 'processing', 'shipped', 'in_transit', 'delivered', 'exception')),
         sum(11 - (order_id IS NULL)::INT - (customer_id IS NULL)::INT - (order_date IS NULL)::INT
             - (status IS NULL)::INT - (total_amount IS NULL)::INT - (payment_status IS NULL)::INT
             - (shipping_status IS NULL)::INT - (shipping_address IS NULL)::INT - (billing_address IS NULL)::INT
             - (notes IS NULL)::INT - (ingested_at IS NULL)::INT) / (11.0 * count(*)) FROM w_rows
  UNION ALL
  SELECT 'payments', count(*), count_if(status NOT IN ('pending', 'completed', 'failed', 'refunded', 'cancelled')),
         sum(25 - (payment_id IS NULL)::INT - (order_id IS NULL)::INT - (customer_id IS NULL)::INT
             - (payment_method IS NULL)::INT - (payment_processor IS NULL)::INT - (amount IS NULL)::INT
             - (transaction_id IS NULL)::INT - (payment_date IS NULL)::INT - (status IS NULL)::INT
             - (failure_reason IS NULL)::INT - (error_code IS NULL)::INT - (retryable IS NULL)::INT
             - (attempts IS NULL)::INT - (card_last4 IS NULL)::INT - (ip_address IS NULL)::INT - (location IS NULL)::INT
             - (risk_score IS NULL)::INT - (risk_status IS NULL)::INT - (indicators IS NULL)::INT
             - (risk_factors IS NULL)::INT - (is_gift IS NULL)::INT - (is_rush IS NULL)::INT - (is_mismatch IS NULL)::INT
             - (is_fraud IS NULL)::INT - (chargeback IS NULL)::INT) / (25.0 * count(*)) FROM p_rows
  UNION ALL
  SELECT 'return_requests', count(*), count_if(status NOT IN ('pending', 'approved', 'processing', 'completed', 'rejected')),
         sum(16 - (return_id IS NULL)::INT - (order_id IS NULL)::INT - (customer_id IS NULL)::INT
             - (product_id IS NULL)::INT - (return_date IS NULL)::INT - (reason IS NULL)::INT - (status IS NULL)::INT
             - (refund_amount IS NULL)::INT - (condition_received IS NULL)::INT - (restocking_cost IS NULL)::INT
             - (return_shipping_cost IS NULL)::INT - (refund_method IS NULL)::INT - (refund_initiated_at IS NULL)::INT
             - (refund_completed_at IS NULL)::INT - (refund_status IS NULL)::INT - (notes IS NULL)::INT)
           / (16.0 * count(*)) FROM r_rows
  UNION ALL
  SELECT 'vendor_profiles', count(*), count_if(NOT rating BETWEEN 1 AND 5),
         sum(21 - (vendor_id IS NULL)::INT - (vendor_name IS NULL)::INT - (contact_name IS NULL)::INT
             - (contact_email IS NULL)::INT - (contact_phone IS NULL)::INT - (country IS NULL)::INT
             - (category IS NULL)::INT - (rating IS NULL)::INT - (status IS NULL)::INT - (total_orders IS NULL)::INT
             - (on_time_delivery_pct IS NULL)::INT - (quality_score IS NULL)::INT - (fill_rate_pct IS NULL)::INT
             - (return_rate_pct IS NULL)::INT - (defect_rate_pct IS NULL)::INT - (cost_variance_pct IS NULL)::INT
             - (innovation_score IS NULL)::INT - (lead_time_days IS NULL)::INT - (response_time_hours IS NULL)::INT
             - (created_date IS NULL)::INT - (contract IS NULL)::INT) / (21.0 * count(*)) FROM v_rows)
SELECT table_name, row_count, bad_rows, (bad_rows / row_count)::DOUBLE AS error_rate, completeness::DOUBLE AS completeness,
       (1 - bad_rows / row_count)::DOUBLE AS accuracy,
       bad_rows / row_count <= 0.05 AND completeness >= 0.95 AND 1 - bad_rows / row_count >= 0.98 AS passed,
       CASE WHEN least(completeness, 1 - bad_rows / row_count) >= 0.95 THEN 'excellent'
            WHEN least(completeness, 1 - bad_rows / row_count) >= 0.85 THEN 'good'
            WHEN least(completeness, 1 - bad_rows / row_count) >= 0.70 THEN 'fair'
            WHEN least(completeness, 1 - bad_rows / row_count) >= 0.50 THEN 'poor' ELSE 'critical' END AS grade
FROM g"""),
    "stream_daily_revenue": with_ctes(["valid"], """
SELECT order_ts::DATE AS day, sum(total_amount)::DECIMAL(22,2) AS revenue, count(*) AS orders FROM valid
WHERE ingested_at IS NULL OR ingested_at <= order_ts + INTERVAL 7 DAY GROUP BY 1"""),
    "stream_velocity_windows": """
WITH p AS (SELECT customer_id, epoch_us(payment_date) AS t FROM payments WHERE customer_id IS NOT NULL),
w AS (SELECT customer_id, unnest(generate_series((t // 300000000 - 11) * 300000000, (t // 300000000) * 300000000,
                                                 300000000)) AS s, t FROM p)
SELECT customer_id, make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end, count(*) AS payments
FROM w WHERE s <= t AND t < s + 3600000000 GROUP BY customer_id, s HAVING count(*) > 3""",
    "route_alerts": with_ctes(["alerts"], """
, isl AS (SELECT *, epoch(bucket_start) // 3600 - row_number() OVER (PARTITION BY rule ORDER BY bucket_start) AS island
          FROM alerts)
SELECT bucket_start, rule, severity,
       CASE WHEN severity = 'critical' THEN 'immediate' WHEN severity = 'high' THEN 'within_5_min' ELSE 'batched' END
         AS routing,
       hour(bucket_start) >= 22 OR hour(bucket_start) < 6 AS quiet_hours,
       min(bucket_start) OVER (PARTITION BY rule, island) AS episode_start,
       count(*) OVER (PARTITION BY rule, island) AS episode_alerts
FROM isl"""),
    "revenue_concentration": with_ctes(["valid", "customers"], """
, j AS (SELECT c.state, c.country, v.total_amount FROM valid v JOIN customers c USING (customer_id)),
dom AS (SELECT state, sum(total_amount) AS revenue FROM j WHERE country IN ('USA', 'United States') GROUP BY state),
ranked AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, state NULLS FIRST) AS r FROM dom),
b AS (SELECT 'top_5_states' AS bucket, coalesce(sum(revenue) FILTER (WHERE r <= 5), 0) AS revenue FROM ranked
      UNION ALL SELECT 'other_states', coalesce(sum(revenue) FILTER (WHERE r > 5), 0) FROM ranked
      UNION ALL SELECT 'international', coalesce(sum(total_amount), 0) FROM j
        WHERE country IS NULL OR country NOT IN ('USA', 'United States'))
SELECT bucket, revenue::DECIMAL(22,2) AS revenue, (100.0 * revenue / sum(revenue) OVER ())::DOUBLE AS share FROM b"""),
    "top_regions": with_ctes(["regional"], """
, errs AS (
  SELECT state, count_if(zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')
         OR state NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME',
                          'MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA',
                          'RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')
         OR coalesce(starts_with(lower(address), 'po box'), FALSE) OR address IS NULL
         OR coalesce(country NOT IN ('USA', 'United States'), TRUE)) AS address_errors
  FROM customers WHERE state IS NOT NULL GROUP BY state)
SELECT row_number() OVER (ORDER BY revenue DESC, state)::INT AS rank, state, revenue,
       (SELECT count(*) FROM regional) AS regions, coalesce(address_errors, 0) AS address_errors
FROM regional LEFT JOIN errs USING (state) ORDER BY revenue DESC, state LIMIT 10"""),
    "seasonal_forecast": with_ctes(["monthly"], """
, s AS (SELECT (12 * (year - 2023) + month)::DOUBLE AS m, revenue::DOUBLE AS y FROM monthly),
fit AS (SELECT regr_slope(y, m) AS b, regr_intercept(y, m) AS a, count(*) AS n, max(m)::INT AS last FROM s),
sd AS (SELECT sqrt(sum(pow(y - (a + b * m), 2)) / (n - 2)) AS sd FROM s, fit GROUP BY n)
SELECT make_date((2023 + (last + k - 1) // 12)::INT, ((last + k - 1) % 12 + 1)::INT, 1) AS month,
       a + b * (last + k) AS forecast, a + b * (last + k) - 1.96 * sd AS lower, a + b * (last + k) + 1.96 * sd AS upper
FROM fit, sd, range(1, 13) g(k)"""),
})

CTES["patterns"] = """
pp AS (SELECT payment_id, customer_id, amount, risk_status, payment_date, location, is_gift, is_rush, is_mismatch,
              chargeback.filed_date AS filed FROM payments WHERE customer_id IS NOT NULL),
patterns AS (
  SELECT p.payment_id, 'card_testing' AS pattern, p.customer_id, p.amount, p.risk_status FROM pp p
  WHERE p.amount >= 100 AND (SELECT count(*) FROM pp q WHERE q.customer_id = p.customer_id AND q.amount < 10
          AND (q.payment_date, q.payment_id) < (p.payment_date, p.payment_id)
          AND q.payment_date >= p.payment_date - INTERVAL 60 MINUTE) >= 3
  UNION ALL
  SELECT p.payment_id, 'account_takeover', p.customer_id, p.amount, p.risk_status FROM pp p
  WHERE p.amount >= 500 AND p.location IS NOT NULL
    AND EXISTS (SELECT 1 FROM pp q WHERE q.customer_id = p.customer_id
                AND (q.payment_date, q.payment_id) < (p.payment_date, p.payment_id))
    AND NOT EXISTS (SELECT 1 FROM pp q WHERE q.customer_id = p.customer_id AND q.location = p.location
                    AND (q.payment_date, q.payment_id) < (p.payment_date, p.payment_id))
  UNION ALL
  SELECT payment_id, 'triangulation', customer_id, amount, risk_status FROM pp WHERE is_gift AND is_rush AND is_mismatch
  UNION ALL
  SELECT p.payment_id, 'friendly_fraud', p.customer_id, p.amount, p.risk_status FROM pp p
  WHERE EXISTS (SELECT 1 FROM pp q WHERE q.customer_id = p.customer_id AND q.payment_id <> p.payment_id
                AND q.filed < p.payment_date::DATE))"""

REFERENCE_SQL.update({
    "stream_payment_alerts": REFERENCE_SQL["evaluate_alerts"],
    "fraud_pattern_detection": with_ctes(["patterns"], "SELECT * FROM patterns"),
    "pattern_block_rate": with_ctes(["patterns"], """
SELECT pattern, count(*) AS occurrences, count_if(risk_status = 'blocked') AS blocked,
       round_even(100.0 * count_if(risk_status = 'blocked') / count(*), 1)::DOUBLE AS block_rate
FROM patterns GROUP BY pattern"""),
    "order_line_flags": with_ctes(["clean_orders", "lines"], """
SELECT * FROM (
  SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount, l.total_price,
         (l.quantity * l.unit_price - coalesce(l.discount, 0))::DECIMAL(22,2) AS expected_total,
         l.order_id IN (SELECT order_id FROM orders) AS known_order,
         coalesce(l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL), FALSE)
           AS known_product,
         l.total_price = l.quantity * l.unit_price - coalesce(l.discount, 0) AS price_rule_ok
  FROM lines l)
WHERE NOT known_order OR NOT known_product OR NOT price_rule_ok"""),
    "overview_refresh": with_ctes(["valid"], """
, cur AS (SELECT coalesce(sum(total_amount), 0) AS r, count(*) AS n FROM valid WHERE order_ts >= TIMESTAMP '2025-10-03'),
prev AS (SELECT coalesce(sum(total_amount), 0) AS r, count(*) AS n FROM valid
         WHERE order_ts >= TIMESTAMP '2025-07-05' AND order_ts < TIMESTAMP '2025-10-03')
SELECT CASE WHEN cur.n = 0 THEN 0 ELSE cur.r END::DECIMAL(22,2) AS revenue, cur.n AS orders,
       CASE WHEN cur.n = 0 THEN 0 ELSE cur.r / cur.n END::DOUBLE AS aov,
       CASE WHEN cur.n = 0 OR prev.r = 0 THEN 0 ELSE 100.0 * (cur.r - prev.r) / prev.r END::DOUBLE AS revenue_delta,
       CASE WHEN cur.n = 0 OR prev.n = 0 THEN 0 ELSE 100.0 * (cur.n - prev.n) / prev.n END::DOUBLE AS orders_delta,
       (SELECT count(*) FROM shoppers) AS total_customers,
       (SELECT count(*) FROM shoppers WHERE registration_date >= DATE '2025-10-03') AS new_customers,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM products WHERE stock_quantity < 10) AS low_stock_items,
       (100.0 * (SELECT count(*) FROM return_requests) / greatest(cur.n, 1))::DOUBLE AS return_rate,
       ((SELECT count(*) FROM web_orders) > 0)::INT + ((SELECT count(*) FROM shoppers) > 0)::INT
       + ((SELECT count(*) FROM products) > 0)::INT + ((SELECT count(*) FROM return_requests) > 0)::INT AS sources_loaded
FROM cur, prev"""),
    "customer_audit_profile": with_ctes(["customer_issues", "dup_groups", "rfm"], f"""
, issues AS (
  SELECT customer_id, CASE WHEN email IS NULL THEN 'critical'
              WHEN position('@' IN email) = 0 OR position('.' IN email) = 0 OR phone IS NULL THEN 'high'
              ELSE 'medium' END AS severity FROM customers),
seg AS (
  SELECT c.customer_id, CASE WHEN coalesce(o.n, 0) >= 10 AND coalesce(o.revenue, 0) >= 1500 THEN 'High Value'
                             WHEN coalesce(o.n, 0) >= 5 THEN 'Regular' WHEN coalesce(o.n, 0) >= 1 THEN 'New Customers'
                             ELSE 'At Risk' END AS segment
  FROM customers c LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS revenue FROM orders
                              WHERE total_amount IS NOT NULL GROUP BY customer_id) o USING (customer_id))
SELECT c.customer_id, CASE WHEN ci.issue_count > 0 THEN i.severity END AS severity, ci.issue_count::INT AS issue_count,
       coalesce(ge.group_id, gn.group_id) AS duplicate_group, seg.segment,
       CASE WHEN rfm.customer_id IS NOT NULL THEN {_SEGMENT.replace('r_score', 'rfm.r_score')
       .replace('m_score', 'rfm.m_score')} END AS rfm_segment
FROM customers c JOIN customer_issues ci USING (customer_id) JOIN issues i USING (customer_id)
LEFT JOIN dup_groups ge ON ge.kind = 0 AND ge.email = c.email
LEFT JOIN dup_groups gn ON gn.kind = 1 AND gn.customer_name = c.name
JOIN seg USING (customer_id) LEFT JOIN rfm USING (customer_id)"""),
    "load_tables_with_defaults": with_ctes(["clean_orders"], """
SELECT 'shoppers' AS table_name, 'country' AS column_name, 'USA' AS default_value, count(*) AS row_count,
       count_if(country IS NULL) AS filled FROM shoppers
UNION ALL SELECT 'products', 'stock_quantity', '0', count(*), count_if(stock_quantity IS NULL) FROM products
UNION ALL SELECT 'products', 'is_active', 'true', count(*), count_if(is_active IS NULL) FROM products
UNION ALL SELECT 'web_orders', 'status', 'pending', count(*), count_if(status IS NULL) FROM orders
UNION ALL SELECT 'web_orders', 'payment_status', 'unpaid', count(*), count_if(payment_status IS NULL) FROM orders
UNION ALL SELECT 'web_orders', 'shipping_status', 'pending', count(*), count_if(shipping_status IS NULL) FROM orders
UNION ALL SELECT 'order_lines', 'discount', '0.00', count(*), count_if(discount IS NULL) FROM order_lines
UNION ALL SELECT 'inventory_counts', 'reorder_point', '10', count(*), count_if(reorder_point IS NULL) FROM inventory_counts
UNION ALL SELECT 'return_requests', 'status', 'pending', count(*), count_if(status IS NULL) FROM return_requests
UNION ALL SELECT 'vendor_profiles', 'status', 'active', count(*), count_if(status IS NULL) FROM vendor_profiles"""),
})

REFERENCE_SQL.update({
    "product_dedup_merge": """
SELECT p.product_id, coalesce(g.canonical_id, p.product_id) AS canonical_id,
       coalesce(g.canonical_id <> p.product_id, FALSE) AS is_duplicate, coalesce(g.n, 1)::BIGINT AS group_size
FROM products p LEFT JOIN (SELECT sku, min(product_id) AS canonical_id, count(*) AS n FROM products
                           WHERE sku IS NOT NULL GROUP BY sku) g USING (sku)""",
    "tier_retention": with_ctes(["clean_orders", "customers"], """
, per AS (
  SELECT customer_id,
         bool_or(order_ts >= TIMESTAMP '2025-10-03') AS cur,
         bool_or(order_ts < TIMESTAMP '2025-10-03') AS prev,
         sum(total_amount) FILTER (WHERE order_ts >= TIMESTAMP '2025-10-03') AS spend
  FROM orders WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND order_ts >= TIMESTAMP '2025-07-05' AND order_ts < TIMESTAMP '2026-01-01'
  GROUP BY customer_id)
SELECT c.tier, count(*) AS members, count_if(per.prev) AS active_before, count_if(per.cur) AS active_recent,
       count_if(per.cur AND per.prev) AS retained,
       (100.0 * count_if(per.cur AND per.prev) / nullif(count_if(per.prev), 0))::DOUBLE AS retention_rate,
       coalesce(sum(per.spend), 0)::DECIMAL(22,2) AS recent_spend
FROM customers c LEFT JOIN per USING (customer_id) WHERE c.is_member GROUP BY c.tier"""),
})

CTES["category_sales"] = """
category_of AS (SELECT DISTINCT ON (product_id) product_id, category FROM products),
sales AS (
  SELECT l.order_item_id, l.order_id, o.customer_id, o.order_ts, coalesce(p.category, 'Uncategorized') AS category, l.quantity, l.total_price
  FROM lines l JOIN orders o USING (order_id) LEFT JOIN category_of p ON p.product_id = l.product_id)"""
NEEDS["category_sales"] = ["clean_orders", "lines"]

REFERENCE_SQL.update({
    "filtered_payments": """
SELECT payment_id, transaction_id, order_id, customer_id, amount, payment_method, payment_processor, status, payment_date, risk_score
FROM payments
WHERE payment_date >= TIMESTAMP '2025-12-02' AND status IN ('completed', 'pending', 'failed') AND payment_method IN ('credit_card', 'debit_card')
  AND (contains(lower(coalesce(transaction_id, '')), 'txn-') OR contains(coalesce(order_id::VARCHAR, ''), 'txn-'))""",
    "filtered_shipments": with_ctes(["current"], """
SELECT shipment_id, order_id, carrier, tracking_number, status, shipped_date, delivered_date, destination_state, shipping_cost, address_validated
FROM current
WHERE shipped_date >= TIMESTAMP '2025-12-02' AND carrier IN ('Northpost', 'Parcelwing', 'Rapidex')
  AND status IN ('in_transit', 'delayed', 'exception', 'delivered')
  AND (contains(shipment_id::VARCHAR, '7') OR contains(coalesce(order_id::VARCHAR, ''), '7') OR contains(coalesce(tracking_number, ''), '7'))"""),
    "filtered_returns": """
WITH named AS (SELECT *, coalesce(nullif(lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS plain FROM return_requests)
SELECT return_id, order_id, customer_id, product_id, plain AS reason, status, refund_amount, return_date
FROM named
WHERE return_date >= DATE '2025-10-03' AND status IN ('pending', 'approved', 'processing') AND plain IN ('defective', 'size issue', 'unknown')
  AND (contains(return_id::VARCHAR, '9') OR contains(coalesce(order_id::VARCHAR, ''), '9'))""",
    "sustained_alerts": """
WITH dated AS (
  SELECT * FROM inventory_counts
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, count_date ORDER BY count_id DESC) = 1),
grid AS (
  SELECT unnest(generate_series(date_trunc('hour', min(payment_date)), date_trunc('hour', max(payment_date)), INTERVAL 1 HOUR)) AS seen FROM payments),
rates AS (
  SELECT date_trunc('hour', payment_date) AS seen, 100.0 * count_if(status = 'failed') / count(*) AS value FROM payments GROUP BY 1),
readings AS (
  SELECT 'low_stock' AS rule, product_id || '/' || warehouse_id AS subject, count_date::TIMESTAMP AS seen,
         coalesce(physical_qty, system_qty)::DOUBLE AS value, coalesce(physical_qty, system_qty) < reorder_point AS bad
  FROM dated WHERE reorder_point IS NOT NULL
  UNION ALL
  SELECT 'error_rate', 'all', seen, coalesce(value, 0), coalesce(value, 0) > 5 FROM grid LEFT JOIN rates USING (seen)),
numbered AS (
  SELECT *, lead(seen) OVER w AS next_at, count_if(NOT bad) OVER w AS run FROM readings WINDOW w AS (PARTITION BY rule, subject ORDER BY seen)),
placed AS (
  SELECT *, min(seen) OVER r AS started, row_number() OVER r AS place FROM numbered WHERE bad WINDOW r AS (PARTITION BY rule, subject, run ORDER BY seen))
SELECT rule, subject, min(seen) AS started_at,
       min(seen) FILTER (WHERE CASE WHEN rule = 'low_stock' THEN seen >= started + INTERVAL 14 DAY ELSE place >= 3 END) AS raised_at,
       max(seen) AS last_at, arg_max_null(next_at, seen) AS resolved_at, count(*) AS readings,
       CASE WHEN rule = 'low_stock' THEN min(value) ELSE max(value) END AS worst
FROM placed GROUP BY rule, subject, run HAVING raised_at IS NOT NULL""",
    "stock_reconciliation": """
WITH pairs AS (
  SELECT *, coalesce(physical_qty, system_qty) AS stock, lag(count_date) OVER w AS previous_date,
         lag(coalesce(physical_qty, system_qty)) OVER w AS previous_stock
  FROM inventory_counts WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY count_date, count_id)),
moves AS (SELECT DISTINCT * FROM stock_movements),
matched AS (
  SELECT p.count_id, sum(m.quantity)::BIGINT AS moved
  FROM pairs p JOIN moves m ON m.product_id = p.product_id AND m.warehouse_id = p.warehouse_id
       AND m.moved_at >= p.previous_date::TIMESTAMP AND m.moved_at < p.count_date::TIMESTAMP
  GROUP BY 1)
SELECT count_id, product_id, warehouse_id, previous_date, count_date, previous_stock, coalesce(moved, 0) AS moved,
       previous_stock + coalesce(moved, 0) AS expected, stock, stock - (previous_stock + coalesce(moved, 0)) AS unexplained,
       (stock - (previous_stock + coalesce(moved, 0))) * unit_value AS value_impact
FROM pairs LEFT JOIN matched USING (count_id) WHERE previous_date IS NOT NULL""",
    "sales_cube": with_ctes(["category_sales", "customers"], """
, cost_of AS (SELECT DISTINCT ON (product_id) product_id, cost FROM products),
fact AS (
  SELECT date_trunc('month', s.order_ts)::DATE AS month, coalesce(c.state, 'Unknown') AS state, s.category, s.order_id, s.customer_id,
         s.total_price, s.total_price - s.quantity * k.cost AS margin
  FROM sales s LEFT JOIN (SELECT DISTINCT ON (customer_id) customer_id, state FROM customers) c USING (customer_id)
       LEFT JOIN lines l USING (order_item_id) LEFT JOIN cost_of k ON k.product_id = l.product_id)
SELECT CASE grouping(month, state, category) WHEN 0 THEN 'month+state+category' WHEN 1 THEN 'month+state' WHEN 2 THEN 'month+category' WHEN 3 THEN 'month'
         WHEN 4 THEN 'state+category' WHEN 5 THEN 'state' WHEN 6 THEN 'category' ELSE 'total' END AS level,
       month, state, category, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_price) AS revenue, sum(margin) AS margin
FROM fact GROUP BY CUBE (month, state, category)"""),
    "category_demand_forecast": with_ctes(["category_sales"], """
, units AS (SELECT category, date_trunc('month', order_ts)::DATE AS month, sum(quantity)::DOUBLE AS y FROM sales GROUP BY 1, 2),
grid AS (
  SELECT category, unnest(generate_series(min(month), (SELECT max(month) FROM units), INTERVAL 1 MONTH))::DATE AS month FROM units GROUP BY 1),
series AS (
  SELECT category, month, coalesce(y, 0) AS y, row_number() OVER (PARTITION BY category ORDER BY month) AS t FROM grid LEFT JOIN units USING (category, month)),
trend AS (
  SELECT category, regr_intercept(y, t) AS a, regr_slope(y, t) AS b, avg(y) AS mean, count(*) AS n, max(month) AS last FROM series GROUP BY 1 HAVING count(*) >= 3),
seasons AS (SELECT category, month(month) AS season, avg(y) AS season_mean FROM series GROUP BY 1, 2),
errors AS (
  SELECT category, sqrt(sum((y - (a + b * t) * coalesce(season_mean / nullif(mean, 0), 1)) ** 2) / (max(n) - 2)) AS s
  FROM series JOIN trend USING (category) JOIN seasons ON seasons.category = series.category AND season = month(month) GROUP BY 1),
ahead AS (
  SELECT trend.*, (last + to_months(step))::DATE AS month, n + step AS t FROM trend, (SELECT unnest(range(1, 13))::INT AS step)),
fitted AS (
  SELECT ahead.category, month, (a + b * t) * coalesce(season_mean / nullif(mean, 0), 1) AS fit
  FROM ahead LEFT JOIN seasons ON seasons.category = ahead.category AND season = month(month))
SELECT category, month, fit AS forecast, fit - 1.96 * s AS lower, fit + 1.96 * s AS upper FROM fitted JOIN errors USING (category)"""),
    "sales_anomalies": with_ctes(["category_sales"], """
, daily AS (SELECT category, order_ts::DATE AS day, sum(total_price) AS revenue FROM sales GROUP BY 1, 2),
grid AS (
  SELECT category, unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY 1),
judged AS (
  SELECT category, day, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue, avg(coalesce(revenue, 0)::DOUBLE) OVER w AS expected,
         stddev_samp(coalesce(revenue, 0)::DOUBLE) OVER w AS spread, count(*) OVER w AS held
  FROM grid LEFT JOIN daily USING (category, day)
  WINDOW w AS (PARTITION BY category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT category, day, revenue, expected, spread, CASE WHEN revenue > expected THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE held = 28 AND abs(revenue::DOUBLE - expected) > 3 * spread"""),
    "price_elasticity": with_ctes(["clean_orders", "lines"], """
, weekly AS (
  SELECT product_id, date_trunc('week', order_ts) AS week, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS paid,
         min(unit_price) AS low, max(unit_price) AS high
  FROM lines JOIN orders USING (order_id) WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY 1, 2),
steady AS (
  SELECT product_id, count(DISTINCT (paid * 100)::HUGEINT // gcd((paid * 100)::HUGEINT, units) || '/' || units // gcd((paid * 100)::HUGEINT, units)) = 1 AS steady
  FROM weekly GROUP BY 1)
SELECT product_id, count(*) AS weeks, sum(units)::BIGINT AS units, min(low) AS min_price, max(high) AS max_price,
       CASE WHEN count(*) >= 3 AND NOT any_value(steady) THEN regr_slope(ln(units), ln(paid::DOUBLE / units)) END AS elasticity
FROM weekly JOIN steady USING (product_id) GROUP BY 1"""),
})

REFERENCE_SQL["stream_overdue_payments"] = with_ctes(["clean_orders"], """
, due AS (SELECT *, order_ts + INTERVAL 2 DAY AS due_at FROM orders WHERE coalesce(status, '') <> 'cancelled')
SELECT d.order_id, any_value(d.customer_id) AS customer_id, any_value(order_ts) AS order_ts, any_value(due_at) AS due_at,
       any_value(d.total_amount) AS total_amount, count(*) FILTER (WHERE p.status = 'failed' AND payment_date <= due_at) AS failed_attempts
FROM due d LEFT JOIN payments p USING (order_id)
WHERE due_at < TIMESTAMP '2026-01-01'
GROUP BY d.order_id HAVING count(*) FILTER (WHERE p.status IN ('completed', 'refunded') AND payment_date <= due_at) = 0""")
