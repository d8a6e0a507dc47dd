WITH RECURSIVE items AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS all_orders FROM ${basket_items}
),
occurrences(order_id, products, order_count, all_orders) AS (
    SELECT order_id, [product_name], count(*) OVER (PARTITION BY product_name), all_orders FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_name),
           count(*) OVER (PARTITION BY products, product_name), items.all_orders
    FROM occurrences JOIN items USING (order_id)
    WHERE order_count >= 5 AND 1000 * order_count >= items.all_orders AND product_name > products[-1]
)
SELECT DISTINCT products, len(products)::INT AS set_size, order_count, order_count / all_orders AS support
FROM occurrences
WHERE len(products) > 1 AND order_count >= 5 AND 1000 * order_count >= all_orders
