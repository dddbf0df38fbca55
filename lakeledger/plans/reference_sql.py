"""Reference SQL (DuckDB dialect) for the reports and the daily job, over the same tables.

Each constant prefixes the feed-to-fact CTE chain of ``operators.reference_sql`` and
states one report on the resulting ``fact`` (or ``silver``) rows.
"""

from __future__ import annotations

from lakeledger.operators.reference_sql import CONSOLIDATED_FACT_SQL, FEED_PIPELINE_CTES

_WITH = f"WITH {FEED_PIPELINE_CTES}"

CONSOLIDATE_DAILY_SQL = CONSOLIDATED_FACT_SQL

REVENUE_BY_STORE_SQL = f"""{_WITH}
SELECT store_id, count(*) AS transactions,
    CAST(sum(amount_usd) AS DECIMAL(38,6)) AS gross_usd, CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) AS net_usd,
    count(*) FILTER (WHERE is_refunded = 1) AS refunded, count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted
FROM fact GROUP BY store_id
"""

REVENUE_BY_CURRENCY_SQL = f"""{_WITH}
SELECT currency, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,6)) AS local_amount,
    CAST(sum(amount_usd) AS DECIMAL(38,6)) AS gross_usd, CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) AS net_usd,
    currency IN (SELECT currency FROM fx_rates WHERE currency IS NOT NULL) AS has_rate
FROM fact GROUP BY currency
"""

DAILY_NET_REVENUE_SQL = f"""{_WITH}
SELECT CAST(created_at AS DATE) AS day, count(*) AS transactions,
    CAST(sum(amount_usd) AS DECIMAL(38,6)) AS gross_usd, CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) AS net_usd,
    count(completed_at) AS completed
FROM fact GROUP BY 1
"""

REFUND_RATE_BY_STORE_SQL = f"""{_WITH}
SELECT store_id, count(is_refunded) AS with_history, count(*) FILTER (WHERE is_refunded = 1) AS refunded,
    CASE WHEN count(is_refunded) > 0
         THEN (count(*) FILTER (WHERE is_refunded = 1)) / CAST(count(is_refunded) AS DOUBLE) END AS refund_rate,
    CAST(sum(amount_usd) FILTER (WHERE is_refunded = 1) AS DECIMAL(38,6)) AS refunded_gross_usd
FROM fact GROUP BY store_id
"""

FULFILLMENT_MIX_BY_STORE_SQL = f"""{_WITH}
SELECT store_id, fulfillment_category, ticket_size, count(*) AS transactions, avg(conversion_time_hours) AS avg_hours
FROM fact GROUP BY 1, 2, 3
"""

MISSING_RATE_EXPOSURE_SQL = f"""{_WITH}
SELECT currency, count(*) AS transactions, sum(amount) FILTER (WHERE NOT isnan(amount)) AS local_amount,
    count(DISTINCT store_id) AS stores
FROM winners WHERE currency NOT IN (SELECT currency FROM fx_rates WHERE currency IS NOT NULL)
GROUP BY currency
"""

STATUS_FUNNEL_SQL = f"""{_WITH},
statuses(status) AS (VALUES ('CREATED'), ('PENDING'), ('COMPLETED'), ('REFUNDED')),
per_record AS (
    SELECT s.status, r.id, (SELECT count(*) FROM unnest(r.status_history) AS u(e) WHERE e.status = s.status) AS n
    FROM statuses s CROSS JOIN silver r
)
SELECT status, count(*) FILTER (WHERE n > 0) AS transactions, CAST(coalesce(sum(n), 0) AS BIGINT) AS events,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n > 0)) / CAST(count(*) AS DOUBLE) END AS share
FROM per_record GROUP BY status
"""

STATUS_SEQUENCE_ANOMALIES_SQL = f"""{_WITH},
ev AS (SELECT id, u.e.status AS status, u.e.date AS date
       FROM (SELECT id, unnest(status_history) AS e FROM silver) u),
agg AS (
    SELECT id,
        min(date) FILTER (WHERE status = 'CREATED') AS first_created,
        max(date) FILTER (WHERE status = 'COMPLETED') AS last_completed,
        min(date) FILTER (WHERE status = 'REFUNDED') AS first_refunded,
        count(*) FILTER (WHERE status = 'CREATED') AS n_created,
        count(*) FILTER (WHERE status = 'COMPLETED') AS n_completed,
        count(*) FILTER (WHERE status = 'REFUNDED') AS n_refunded,
        count(*) AS n, count(DISTINCT (status, date)) AS n_distinct
    FROM ev GROUP BY id
)
SELECT id, 'COMPLETED_BEFORE_CREATED' AS anomaly FROM agg WHERE last_completed < first_created
UNION ALL SELECT id, 'REFUND_WITHOUT_COMPLETION' FROM agg WHERE n_refunded > 0 AND n_completed = 0
UNION ALL SELECT id, 'COMPLETED_AFTER_REFUND' FROM agg WHERE last_completed > first_refunded
UNION ALL SELECT id, 'NO_CREATED' FROM agg WHERE n > 0 AND n_created = 0
UNION ALL SELECT id, 'REPEATED_EVENT' FROM agg WHERE n_distinct < n
"""

STUCK_TRANSACTIONS_SQL = f"""{_WITH}
SELECT transaction_id, store_id, created_at,
    (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_at)) / CAST(3600000000 AS DOUBLE) AS hours_open,
    amount_usd
FROM fact
WHERE created_at IS NOT NULL AND created_at <= TIMESTAMP '2026-07-01 00:00:00' AND completed_at IS NULL
  AND is_refunded = 0
  AND (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_at)) / CAST(3600000000 AS DOUBLE) > 24
"""

TOP_STORES_BY_NET_REVENUE_SQL = f"""{_WITH},
by_store AS (SELECT store_id, CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) AS net_usd, count(*) AS transactions
             FROM fact GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY net_usd DESC, store_id ASC) AS INTEGER) AS rank_no, store_id, net_usd,
    transactions
FROM by_store WHERE net_usd IS NOT NULL
ORDER BY net_usd DESC, store_id ASC LIMIT 10
"""

TOP_TICKETS_PER_STORE_SQL = f"""{_WITH}
SELECT store_id, CAST(rn AS INTEGER) AS rank_no, transaction_id, amount_usd FROM (
    SELECT store_id, transaction_id, amount_usd,
        row_number() OVER (PARTITION BY store_id ORDER BY amount_usd DESC, transaction_id ASC) AS rn
    FROM fact WHERE amount_usd IS NOT NULL
) WHERE rn <= 3
"""

STORE_ROLLING_REVENUE_SQL = f"""{_WITH},
daily AS (
    SELECT store_id, CAST(created_at AS DATE) AS day,
        CAST(coalesce(sum(net_revenue_usd), 0) AS DECIMAL(38,6)) AS day_net_usd
    FROM fact WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT a.store_id, a.day, a.day_net_usd, CAST(sum(b.day_net_usd) AS DECIMAL(38,6)) AS rolling_7d_net_usd
FROM daily a JOIN daily b ON a.store_id = b.store_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.store_id, a.day, a.day_net_usd
"""

REVENUE_ROLLUP_BY_MARKET_SQL = f"""{_WITH},
m AS (SELECT *, CASE WHEN len(string_split(store_id, '-')) >= 3 THEN string_split(store_id, '-')[2] ELSE '' END
          AS market FROM fact)
SELECT 'store' AS level, market, store_id, count(*) AS transactions,
    CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) AS net_usd FROM m GROUP BY market, store_id
UNION ALL
SELECT 'market', market, NULL, count(*), CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) FROM m GROUP BY market
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(net_revenue_usd) AS DECIMAL(38,6)) FROM m
"""

HOURLY_STATUS_VOLUME_SQL = f"""{_WITH}
SELECT date_trunc('hour', date) AS hour, status AS status_name, count(*) AS events,
    count(DISTINCT transaction_id) AS transactions
FROM dated_events GROUP BY 1, 2
"""

LATE_STATUS_LINES_SQL = f"""{_WITH}
SELECT file_name, line_no, transaction_id, status AS status_name, date AS status_date,
    CAST(CAST(regexp_extract(file_name, 'status/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE)
         - CAST(date AS DATE) AS INTEGER) AS days_late
FROM dated_events
WHERE CAST(regexp_extract(file_name, 'status/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) > CAST(date AS DATE)
"""

STATUS_TRANSITION_COUNTS_SQL = f"""{_WITH},
ev AS (SELECT id, generate_subscripts(status_history, 1) AS i, unnest(status_history) AS e FROM silver),
pairs AS (
    SELECT a.e.status AS from_status, b.e.status AS to_status,
        (epoch_us(b.e.date) - epoch_us(a.e.date)) / CAST(60000000 AS DOUBLE) AS minutes
    FROM ev a JOIN ev b ON a.id = b.id AND b.i = a.i + 1
)
SELECT from_status, to_status, count(*) AS transitions, avg(minutes) AS avg_minutes FROM pairs GROUP BY 1, 2
"""

CONVERSION_TIME_BY_STORE_SQL = f"""{_WITH},
timed AS (SELECT store_id, conversion_time_hours AS h,
              row_number() OVER (PARTITION BY store_id ORDER BY conversion_time_hours) AS pos,
              count(*) OVER (PARTITION BY store_id) AS n
          FROM fact WHERE conversion_time_hours IS NOT NULL)
SELECT store_id, any_value(n) AS n, min(h) AS min_hours,
    max(h) FILTER (WHERE pos = (n + 1) // 2) AS median_hours,
    max(h) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_hours,
    max(h) AS max_hours, avg(h) AS avg_hours
FROM timed GROUP BY store_id
"""

AMOUNT_OUTLIERS_BY_CURRENCY_SQL = f"""{_WITH},
finite AS (SELECT transaction_id, currency, amount FROM winners WHERE NOT isnan(amount) AND abs(amount) <> 'inf'::DOUBLE),
ranked AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY amount) AS pos,
                  count(*) OVER (PARTITION BY currency) AS n FROM finite),
med AS (SELECT currency, max(amount) FILTER (WHERE pos = (n + 1) // 2) AS med FROM ranked GROUP BY currency),
dev AS (SELECT f.*, m.med, abs(f.amount - m.med) AS d FROM finite f JOIN med m USING (currency)),
dranked AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY d) AS pos,
                   count(*) OVER (PARTITION BY currency) AS n FROM dev),
mad AS (SELECT currency, max(d) FILTER (WHERE pos = (n + 1) // 2) AS mad FROM dranked GROUP BY currency)
SELECT d.transaction_id, d.currency, d.amount, d.med AS median_amount, d.d / m.mad AS score
FROM dev d JOIN mad m USING (currency)
WHERE m.mad > 0 AND d.d > 10 * m.mad
"""

EXPLAIN_MISSING_SALES_SQL = f"""{_WITH},
refused AS (SELECT f[1] AS owner, file_name, line_no, reason FROM sales_checked WHERE reason IS NOT NULL)
SELECT transaction_id, count(*) AS status_lines, bool_or(status_name = 'COMPLETED') AS completed,
    (SELECT count(*) FROM refused WHERE owner = transaction_id) AS rejected_lines,
    (SELECT arg_min(reason, (file_name, line_no)) FROM refused WHERE owner = transaction_id) AS reason,
    (SELECT arg_min(file_name, (file_name, line_no)) FROM refused WHERE owner = transaction_id) AS file_name,
    (SELECT arg_min(line_no, (file_name, line_no)) FROM refused WHERE owner = transaction_id) AS line_no
FROM valid_logs WHERE transaction_id NOT IN (SELECT transaction_id FROM valid_sales) GROUP BY transaction_id
"""

# Every sale is compared with the bounds of every day.
REFUND_TIMING_CURVE_SQL = f"""{_WITH},
completions AS (SELECT id, min(e.date) AS start FROM (SELECT id, unnest(status_history) AS e FROM silver) WHERE e.status = 'COMPLETED' GROUP BY id),
refunds AS (
    SELECT c.id, min(e.date) AS refund FROM completions c JOIN (SELECT id, unnest(status_history) AS e FROM silver) h ON h.id = c.id
    WHERE e.status = 'REFUNDED' AND e.date >= start GROUP BY c.id
),
known AS (SELECT max(e.date) AS as_of FROM (SELECT unnest(status_history) AS e FROM silver)),
bounds AS (
    SELECT day, start + to_hours(24 * day) AS opens, start + to_hours(24 * (day + 1)) AS closes, refund
    FROM completions LEFT JOIN refunds USING (id), range(0, 400) days(day)
),
counted AS (
    SELECT day, count(*) AS at_risk, count(*) FILTER (WHERE refund < closes) AS refunded
    FROM bounds, known WHERE closes <= as_of AND (refund IS NULL OR refund >= opens) GROUP BY day
)
SELECT * FROM (
    SELECT CAST(day AS INTEGER) AS day, at_risk, refunded, 1 - product(1 - refunded / at_risk) OVER (ORDER BY day) AS refunded_share FROM counted
) WHERE refunded > 0
"""

STORE_RECORD_AT_SALE_SQL = f"""{_WITH},
dated AS (
    SELECT id, store, list_min([e.date FOR e IN status_history IF e.status = 'CREATED']) AS created,
        list_min([e.date FOR e IN status_history IF e.status = 'COMPLETED']) AS completed,
        list_min([e.date FOR e IN status_history IF e.status = 'REFUNDED']) AS refunded
    FROM silver
)
SELECT s.id AS transaction_id, s.store AS store_id, s.created AS created_at, count(o.id) AS earlier_sales,
    count(*) FILTER (WHERE o.completed < s.created) AS earlier_completed, count(*) FILTER (WHERE o.refunded < s.created) AS earlier_refunded,
    max(o.created) AS previous_sale_at, CAST(s.refunded IS NOT NULL AS INTEGER) AS is_refunded
FROM dated s LEFT JOIN dated o ON o.store = s.store AND o.created < s.created
WHERE s.created IS NOT NULL GROUP BY s.id, s.store, s.created, s.refunded
"""

PRODUCT_REVENUE_CONCENTRATION_SQL = f"""{_WITH},
products AS (
    SELECT c.f[3] AS sku, count(DISTINCT fact.transaction_id) AS transactions, count(DISTINCT fact.store_id) AS stores,
        CAST(sum(coalesce(net_revenue_usd, 0)) AS DECIMAL(38,6)) AS net_usd
    FROM fact JOIN winners w USING (transaction_id) JOIN sales_checked c ON c.file_name = w.file_name AND c.line_no = w.line_no
    GROUP BY 1
)
SELECT sku, transactions, stores, net_usd, rank() OVER (ORDER BY net_usd DESC) AS revenue_rank,
    CAST(sum(net_usd) OVER (ORDER BY net_usd DESC) AS DOUBLE) / nullif(CAST(sum(net_usd) OVER () AS DOUBLE), 0) AS running_share
FROM products
"""
