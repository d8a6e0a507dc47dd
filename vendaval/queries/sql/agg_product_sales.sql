WITH fact AS ${build_sales_fact}
FROM ${product_mart}
