-- The names of the sales columns, in file order.
['order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'state', 'channel',
 'product_category', 'product_name', 'quantity', 'unit_price', 'discount_pct', 'shipping_cost',
 'payment_status', 'returned', 'salesperson']
