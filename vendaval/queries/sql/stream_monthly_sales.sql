WITH fact AS ${stream_clean_sales}
FROM ${monthly_mart}
