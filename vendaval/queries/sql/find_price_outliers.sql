SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM (
    SELECT order_id, order_date, product_category, product_name, unit_price,
           quantile_disc(unit_price, 0.5) OVER product AS median_price
    FROM ${build_sales_fact}
    WINDOW product AS (PARTITION BY product_category, product_name)
    QUALIFY count(*) OVER product >= 5
)
WHERE unit_price > 10 * median_price OR 10 * unit_price < median_price
