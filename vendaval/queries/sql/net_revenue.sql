SELECT order_id, quantity, unit_price, discount_pct, net_revenue FROM ${build_sales_fact}
