WITH daily AS MATERIALIZED (
    SELECT channel, order_date AS sale_date, sum(net_revenue) AS revenue FROM ${build_sales_fact} GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(range(9))::INT AS weeks_back
    FROM (SELECT channel, DATE '2024-01-01' + unnest(range(366))::INT AS order_date
          FROM (SELECT DISTINCT channel FROM daily))
),
histories AS (
    SELECT calendar.channel, order_date,
           coalesce(max(revenue) FILTER (weeks_back = 0), 0) AS net_revenue,
           list_sort(list(coalesce(revenue, 0)) FILTER (weeks_back > 0)) AS history
    FROM calendar
    LEFT JOIN daily ON daily.channel = calendar.channel AND sale_date = order_date - 7 * weeks_back
    GROUP BY ALL
),
centred AS (SELECT *, ((history[4] + history[5]) * 0.5)::DECIMAL(32, 4) AS expected_revenue FROM histories),
deviations AS (SELECT *, list_sort([abs(past - expected_revenue) FOR past IN history]) AS gaps FROM centred)
SELECT * EXCLUDE (history, gaps),
       ((gaps[4] + gaps[5]) * 0.5)::DECIMAL(32, 4) AS spread,
       spread > 0 AND abs(net_revenue - expected_revenue) > 5 * spread AS is_anomaly
FROM deviations
