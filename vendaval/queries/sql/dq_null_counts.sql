SELECT count(*) - count(COLUMNS(['order_id', 'order_date', 'quantity', 'unit_price', 'discount_pct']))
           AS "null_\0",
       count(*) FILTER (quantity ISNULL OR unit_price ISNULL OR discount_pct ISNULL) AS null_net_revenue
FROM sales_archive
