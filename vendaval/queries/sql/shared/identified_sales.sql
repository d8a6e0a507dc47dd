-- The fact rows of known customers.
FROM ${build_sales_fact} WHERE customer_id <> 'CLI-00000000'
