WITH months AS MATERIALIZED (
    SELECT product_category, ${order_month} AS order_month, sum(net_revenue) AS net_revenue
    FROM (FROM ${build_sales_fact} UNION ALL FROM ${recognize_revenue})
    GROUP BY ALL
)
SELECT this.*,
       max(other.net_revenue) FILTER (other.order_month = this.order_month - INTERVAL 1 MONTH)
           AS previous_month_revenue,
       max(other.net_revenue) FILTER (other.order_month = this.order_month - INTERVAL 1 YEAR)
           AS previous_year_revenue,
       this.net_revenue::DOUBLE / nullif(previous_month_revenue, 0) AS month_ratio,
       this.net_revenue::DOUBLE / nullif(previous_year_revenue, 0) AS year_ratio,
       sum(other.net_revenue) FILTER (year(other.order_month) = year(this.order_month))
           AS year_to_date_revenue
FROM months AS this
JOIN months AS other ON other.product_category = this.product_category AND other.order_month <= this.order_month
GROUP BY 1, 2, 3
