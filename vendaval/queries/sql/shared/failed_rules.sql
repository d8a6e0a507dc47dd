-- The names of the columns that make a typed row invalid.
list_filter([
    if(order_id IS NULL, 'order_id', NULL),
    if(order_date IS NULL, 'order_date', NULL),
    if(product_category IS NULL, 'product_category', NULL),
    if(product_name IS NULL, 'product_name', NULL),
    if(region IS NULL, 'region', NULL),
    if(channel IS NULL, 'channel', NULL),
    if(quantity > 0, NULL, 'quantity'),
    if(unit_price >= 0, NULL, 'unit_price'),
    if(discount_pct BETWEEN 0 AND 1, NULL, 'discount_pct'),
    if(shipping_cost >= 0, NULL, 'shipping_cost'),
    if(payment_status IN ('paid', 'pending', 'cancelled'), NULL, 'payment_status'),
    if(returned IS NULL, 'returned', NULL)
], lambda name: name IS NOT NULL)
