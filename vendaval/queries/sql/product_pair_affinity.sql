WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS orders FROM ${basket_items})
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
