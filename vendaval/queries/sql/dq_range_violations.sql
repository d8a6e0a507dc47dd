SELECT count(*) FILTER (quantity <= 0) AS invalid_quantity,
       count(*) FILTER (unit_price < 0) AS invalid_unit_price,
       count(*) FILTER (discount_pct < 0 OR discount_pct > 1) AS invalid_discount,
       count(*) FILTER (shipping_cost < 0) AS invalid_shipping_cost
FROM sales_archive
