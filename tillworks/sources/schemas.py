"""Schema definitions for all input tables."""

INPUT_COLUMNS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "signup_date": "date",
        "city": "string",
        "country": "string",
        "age": "int",
        "gender": "string",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": "decimal(12,2)",
        "cost": "decimal(12,2)",
    },
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "payment_method": "string",
    },
    "order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(3,2)",
    },
    "reviews": {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_date": "date",
        "review_text": "string",
    },
    "web_sessions": {
        "session_id": "bigint",
        "customer_id": "bigint",
        "session_date": "timestamp_ntz",
        "device": "string",
        "duration_minutes": "double",
        "pages_viewed": "int",
    },
    "legacy_customers": {
        "customer_name": "string",
        "email_addr": "string",
        "signup_dt": "string",
        "home_city": "string",
        "marketing_segment": "string",
    },
    "supplier_catalog": {
        "sku": "bigint",
        "item_name": "string",
        "dept": "string",
        "list_price_usd": "double",
        "supplier_cost": "decimal(12,2)",
        "in_stock_units": "int",
    },
    "order_updates": {
        "update_id": "bigint",
        "order_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "payment_method": "string",
    },
    "feed_files": {
        "file_id": "bigint",
        "feed": "string",
        "exported_at": "timestamp_ntz",
        "content": "string",
    },
    "order_item_arrivals": {"order_item_id": "bigint", "arrived_at": "timestamp_ntz"},
}

DATABASE_TABLES = (
    "customers",
    "products",
    "shop_orders",
    "order_items",
    "reviews",
    "web_sessions",
)
BATCH_INPUTS = (*DATABASE_TABLES, "legacy_customers", "supplier_catalog")

# Map each CSV feed's headers to canonical column names. The order must match the feed's columns in INPUT_COLUMNS.
LEGACY_HEADERS = {
    "Customer Name": "name",
    "EMAIL_ADDR": "email",
    "Signup_Dt": "signup_dt",
    "Home City": "city",
    "Marketing Segment": "segment",
}
CATALOG_HEADERS = {
    "SKU": "product_id",
    "item_name": "catalog_name",
    "dept": "catalog_category",
    "list_price_usd": "catalog_price",
    "supplier_cost": "catalog_cost",
    "in_stock_units": "stock_units",
}
FEED_HEADERS = {"legacy_customers": LEGACY_HEADERS, "supplier_catalog": CATALOG_HEADERS}

# Strings that represent missing values in the feeds.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")


def schema_ddl(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in INPUT_COLUMNS[table].items()
    )


def get_column_mapping(feed: str) -> dict[str, str]:
    """Map each column of a feed's landing table to its canonical name."""
    return dict(zip(INPUT_COLUMNS[feed], FEED_HEADERS[feed].values()))
