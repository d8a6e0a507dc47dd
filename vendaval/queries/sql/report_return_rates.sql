FROM ${agg_category_returns}
