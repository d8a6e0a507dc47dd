WITH fact AS ${build_sales_fact}
FROM ${returns_mart}
