"""Built-in queries over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
scratch warehouse, so they can run on any data without side effects. To persist the tables, call
the underlying jobs in `vendaval.plans` or `vendaval.streaming` with your own warehouse.
"""
