WITH fact AS ${build_sales_fact}
FROM ${monthly_mart}
