-- Revenue per order within a group, in whole cents with halves up.
((((sum(net_revenue) * 200)::HUGEINT + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id)))
    ::DECIMAL(30, 0) * 0.01)::DECIMAL(30, 2)
