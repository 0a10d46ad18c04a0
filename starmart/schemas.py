"""Declared schemas of the raw tables and of the published warehouse.

Raw tables arrive as exported by the marketplace: ids and time stamps are
text, money is a double with two decimals, installments are free text.
Warehouse tables carry the cleaned types; keys are integers, zip prefixes
are zero-padded text, money is an exact decimal.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
}


def columns(spec: str) -> StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."`` column declarations."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = item.split(None, 1)
        type_name = type_name.strip().upper()
        decimal = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", type_name)
        data_type = DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": columns(
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_carrier_date STRING, order_delivered_customer_date STRING, "
        "order_estimated_delivery_date STRING"
    ),
    "shop_order_items": columns(
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE"
    ),
    "shop_order_payments": columns(
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments STRING, payment_value DOUBLE"
    ),
    "shop_order_reviews": columns(
        "review_id STRING, order_id STRING, review_score BIGINT, "
        "review_comment_title STRING, review_comment_message STRING, "
        "review_creation_date STRING, review_answer_timestamp STRING"
    ),
    "shop_customers": columns(
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix BIGINT, "
        "customer_city STRING, customer_state STRING"
    ),
    "shop_sellers": columns(
        "seller_id STRING, seller_zip_code_prefix BIGINT, seller_city STRING, seller_state STRING"
    ),
    "shop_geolocation": columns(
        "geolocation_zip_code_prefix BIGINT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "shop_products": columns(
        "product_id STRING, product_category_name STRING, product_name_lenght DOUBLE, "
        "product_description_lenght DOUBLE, product_photos_qty DOUBLE, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"
    ),
    "shop_category_names": columns(
        "product_category_name STRING, product_category_name_english STRING"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_customer": columns(
        "customer_key BIGINT, customer_id STRING, customer_unique_id STRING, "
        "customer_zip_code_prefix STRING, customer_city STRING, customer_state STRING, "
        "lat DOUBLE, lng DOUBLE, effective_date STRING, end_date STRING, is_current BOOLEAN"
    ),
    "dim_seller": columns(
        "seller_key BIGINT, seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, "
        "seller_state STRING, lat DOUBLE, lng DOUBLE, effective_date STRING, end_date STRING, "
        "is_current BOOLEAN"
    ),
    "dim_product": columns(
        "product_key BIGINT, product_id STRING, category_name_english STRING, "
        "product_category_name STRING, name_length DOUBLE, description_length DOUBLE, "
        "photos_qty DOUBLE, weight_g DOUBLE, length_cm DOUBLE, height_cm DOUBLE, width_cm DOUBLE"
    ),
    "dim_location": columns(
        "location_key BIGINT, zip_code_prefix STRING, city STRING, state STRING, "
        "lat DOUBLE, lng DOUBLE"
    ),
    "dim_date": columns(
        "date_key INT, full_date DATE, year INT, quarter INT, month INT, day INT, "
        "week_of_year INT, day_of_week STRING, is_weekend BOOLEAN, is_holiday BOOLEAN"
    ),
    "dim_payment": columns(
        "payment_key BIGINT, payment_type STRING, payment_installments BIGINT"
    ),
    "fact_order": columns(
        "sales_key BIGINT, order_id STRING, order_item_id BIGINT, product_key BIGINT, "
        "seller_key BIGINT, customer_key BIGINT, payment_key BIGINT, purchase_date_key INT, "
        "approved_date_key INT, carrier_date_key INT, delivery_date_key INT, "
        "estimated_date_key INT, order_status STRING, price DECIMAL(12,2), "
        "freight_value DECIMAL(12,2), review_score_avg DOUBLE, delivery_time_days BIGINT, "
        "is_late_delivery BOOLEAN"
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)
