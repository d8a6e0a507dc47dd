FROM ${build_sales_fact}
