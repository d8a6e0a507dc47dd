-- Each order's distinct product names.
SELECT DISTINCT order_id, product_name FROM ${build_sales_fact}
