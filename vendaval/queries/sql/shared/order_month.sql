date_trunc('month', order_date)::DATE
