-- The rows of `valid` with their three revenue columns, computed in whole billionths.
SELECT *,
       ((((quantity * (unit_price * 1000000000)::HUGEINT * ((1 - discount_pct) * 1000000000)::HUGEINT
           + 500000000) // 1000000000 + 5000000) // 10000000)::DECIMAL(20, 0) * 0.01)
           ::DECIMAL(20, 2) AS net_revenue,
       payment_status = 'paid' AND NOT returned AS is_revenue_eligible,
       if(is_revenue_eligible, net_revenue, 0) AS recognized_net_revenue
FROM valid
