SELECT ${order_month} AS order_month, product_category,
       sum(round(quantity * unit_price, 2)) AS gross_revenue,
       sum(round(quantity * unit_price, 2) - net_revenue) AS discount_amount,
       sum(net_revenue) AS net_revenue,
       sum(if(payment_status = 'cancelled', net_revenue, 0)) AS cancelled_revenue,
       sum(if(payment_status = 'pending', net_revenue, 0)) AS pending_revenue,
       sum(if(payment_status = 'paid' AND returned, net_revenue, 0)) AS returned_revenue,
       sum(recognized_net_revenue) AS recognized_net_revenue
FROM ${build_sales_fact}
GROUP BY ALL
