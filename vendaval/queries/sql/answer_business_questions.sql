WITH answers AS (
    SELECT 9 AS question, 1 AS place, * FROM ${report_volume}
    UNION ALL BY NAME
    SELECT 10 AS question, rank() OVER (ORDER BY order_month) AS place,
           left(order_month::VARCHAR, 7) AS label, * EXCLUDE (order_month)
    FROM ${report_monthly_revenue}
    UNION ALL BY NAME
    SELECT 11 AS question, rank() OVER (ORDER BY net_revenue DESC) AS place,
           * RENAME (product_category AS label)
    FROM ${report_category_ranking}
    UNION ALL BY NAME
    SELECT 12 AS question, * RENAME (product_category AS label, product_name AS sublabel)
    FROM ${report_top_products}
    UNION ALL BY NAME
    SELECT 13 AS question, rank() OVER (PARTITION BY region ORDER BY net_revenue DESC) AS place,
           * RENAME (region AS label, channel AS sublabel)
    FROM ${report_region_channel}
    UNION ALL BY NAME
    SELECT 14 AS question, rank() OVER (ORDER BY return_rate_pct DESC, product_category) AS place,
           * RENAME (product_category AS label)
    FROM ${report_return_rates}
),
as_amounts AS (
    SELECT question, coalesce(label, '') AS label, coalesce(sublabel, '') AS sublabel, place,
           COLUMNS(* EXCLUDE (question, label, sublabel, place))::DECIMAL(30, 2)
    FROM answers
)
SELECT question, label, sublabel, metric, place, value
FROM as_amounts UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (question, label, sublabel, place))))
