"""Names and types shared by every layer of the sales warehouse."""

STAGING_TABLE = "stg_sales_raw"
FACT_TABLE = "fact_sales_clean"

# The columns of a sales export, in file order. Staging stores all of them as strings.
SALES_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "state",
    "channel",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "discount_pct",
    "shipping_cost",
    "payment_status",
    "returned",
    "salesperson",
)
FACT_COLUMNS = (
    *SALES_COLUMNS,
    "net_revenue",
    "is_revenue_eligible",
    "recognized_net_revenue",
)

# The fact table is clustered by the dimensions that reports filter on most often.
FACT_CLUSTERING = ("product_category", "region", "channel")

# Products need a composite key because the same name can appear in multiple categories.
PRODUCT_KEY = ("product_category", "product_name")

PAYMENT_STATUSES = ("paid", "pending", "cancelled")

# Placeholder customer ID shared by all anonymous buyers.
WALK_IN_CUSTOMER = "CLI-00000000"

PARSED_NUMBER_TYPE = "decimal(38,9)"
LINE_MONEY_TYPE = "decimal(20,2)"
MONEY_TYPE = "decimal(30,2)"
