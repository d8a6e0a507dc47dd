SELECT 'uncastable_quantity' AS problem, order_id, quantity AS raw_value FROM ${profile_uncastable}
UNION ALL SELECT 'nonstandard_money', * FROM ${profile_nonstandard_money}
UNION ALL SELECT 'percent_symbol', * FROM ${profile_percent_symbol}
