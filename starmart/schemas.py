"""Names and shapes of the raw sources and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw sources the warehouse build reads, in load order.
RAW_SOURCES = (
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_customers",
    "raw_products",
    "raw_sellers",
    "raw_category_translation",
)

# Geolocation is profiled and crawled but never cleaned or modelled.
ALL_RAW_TABLES = RAW_SOURCES + ("raw_geolocation",)

# Full column lists of the raw exports, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_category_translation": ("product_category_name", "product_category_name_english"),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

# Columns the cleaning and dimension rules read or pass on; a source lacking
# any of them cannot be built. The cleaned tables carry every raw column of
# their source, so all of them are required; extra columns are ignored.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {name: RAW_COLUMNS[name] for name in RAW_SOURCES}


# The first column of each raw table that is meant to identify a row.
RAW_KEYS = {
    "raw_orders": "order_id",
    "raw_reviews": "review_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "raw_category_translation": "product_category_name",
}


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


STAR_DDL = {
    "dim_customer": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "dim_product": (
        "product_id string, product_category_pt string, product_category_en string, "
        "product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double, product_photos_qty int"
    ),
    "dim_seller": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "dim_date": (
        "date_id int, full_date date, year int, month int, day int, quarter int, weekday int, week_of_year int"
    ),
    "fact_orders": (
        "order_id string, order_item_id int, customer_id string, product_id string, seller_id string, "
        "date_id int, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "price double, freight_value double, total_value double, payment_type string, "
        "total_payment_value double, total_installments bigint, review_score double, "
        "delivery_days int, year int, month int"
    ),
}

STAR_SCHEMAS: dict[str, T.StructType] = {name: _schema(ddl) for name, ddl in STAR_DDL.items()}

# Dimensions load before the fact; table_row_counts reports in name order.
STAR_TABLES = ("dim_customer", "dim_product", "dim_seller", "dim_date", "fact_orders")
FACT_COLUMNS = tuple(f.name for f in STAR_SCHEMAS["fact_orders"].fields)
FACT_PARTITIONS = ("year", "month")
