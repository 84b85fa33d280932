"""Declared schemas of the source tables and the warehouse, and the source constraints.

Source tables arrive as Parquet with these columns. Dimension sources are dated full
extracts (``extracted_on``); event tables carry ``recorded_at``, the time a row reached the
source system. Keys are ``bigint``; money is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, SHORT = T.LongType(), T.IntegerType(), T.ShortType()
STR, DATE, TS = T.StringType(), T.DateType(), T.TimestampNTZType()
BOOL = T.BooleanType()
PRICE, RATE = T.DecimalType(10, 2), T.DecimalType(4, 2)
WHOLE, TOTAL = T.DecimalType(18, 0), T.DecimalType(20, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "brands": struct(("brand_id", LONG), ("brand_name", STR)),
    "categories": struct(("category_id", LONG), ("category_name", STR)),
    "products": struct(("product_id", LONG), ("product_name", STR), ("brand_id", LONG),
                       ("category_id", LONG), ("model_year", SHORT), ("list_price", PRICE),
                       ("extracted_on", DATE)),
    "stores": struct(("store_id", LONG), ("store_name", STR), ("phone", STR), ("email", STR),
                     ("street", STR), ("city", STR), ("state", STR), ("zip_code", STR),
                     ("extracted_on", DATE)),
    "staffs": struct(("staff_id", LONG), ("first_name", STR), ("last_name", STR),
                     ("email", STR), ("phone", STR), ("active", SHORT), ("store_id", LONG),
                     ("manager_id", LONG), ("extracted_on", DATE)),
    "customers": struct(("customer_id", LONG), ("first_name", STR), ("last_name", STR),
                        ("phone", STR), ("email", STR), ("street", STR), ("city", STR),
                        ("state", STR), ("zip_code", STR), ("extracted_on", DATE)),
    "gift_cards": struct(("id", LONG), ("gift_code", STR), ("amount", WHOLE), ("count", INT),
                         ("extracted_on", DATE)),
    "gift_card_usages": struct(("id", LONG), ("card", LONG), ("customer", LONG),
                               ("date", DATE), ("recorded_at", TS)),
    "customer_services": struct(("id", LONG), ("customer_id", LONG), ("type", LONG),
                                ("date", DATE), ("cost", WHOLE), ("description", STR),
                                ("recorded_at", TS)),
    "store_orders": struct(("order_id", LONG), ("customer_id", LONG), ("order_date", DATE),
                           ("required_date", DATE), ("store_id", LONG), ("staff_id", LONG),
                           ("recorded_at", TS)),
    "order_items": struct(("order_id", LONG), ("item_id", INT), ("product_id", LONG),
                          ("quantity", INT), ("list_price", PRICE), ("discount", RATE),
                          ("recorded_at", TS)),
    "stocks": struct(("store_id", LONG), ("product_id", LONG), ("quantity", INT)),
}

# Sources that a warehouse loads only if asked to; dated full extracts as well.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "customer_service_type": struct(("id", LONG), ("type", STR), ("description", STR), ("extracted_on", DATE)),
}

# Dimension sources delivered as dated full extracts, keyed by their first column.
EXTRACT_TABLES = ("products", "stores", "staffs", "customers", "gift_cards")
# Lookup tables delivered whole, without a date.
WHOLE_TABLES = ("brands", "categories", "stocks")
# Event tables and the business date that places a row in a load window.
EVENT_DATE_COLUMN = {"store_orders": "order_date", "customer_services": "date",
                     "gift_card_usages": "date"}
EVENT_ID_COLUMN = {"store_orders": "order_id", "customer_services": "id",
                   "gift_card_usages": "id"}

# Source constraints: columns that must not be NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("product_name", "brand_id", "category_id", "model_year", "list_price"),
    "customers": ("first_name", "last_name", "email"),
    "stores": ("store_name",),
    "staffs": ("first_name", "last_name", "email", "active", "store_id"),
    "store_orders": ("order_date", "required_date", "store_id", "staff_id"),
    "order_items": ("order_id", "item_id", "product_id", "quantity", "list_price",
                    "recorded_at"),
    "stocks": ("store_id", "product_id"),
}

# Source constraints: largest string length in characters, white space included.
MAX_WIDTHS: dict[str, dict[str, int]] = {
    "brands": {"brand_name": 255},
    "categories": {"category_name": 255},
    "products": {"product_name": 255},
    "customers": {"first_name": 255, "last_name": 255, "phone": 25, "email": 255,
                  "street": 255, "city": 50, "state": 25, "zip_code": 5},
    "stores": {"store_name": 255, "phone": 25, "email": 255, "street": 255, "city": 255,
               "state": 10, "zip_code": 5},
    "staffs": {"first_name": 50, "last_name": 50, "email": 255, "phone": 25},
    "gift_cards": {"gift_code": 50},
    "customer_services": {"description": 500},
}

# Primary and unique keys of the source model, checked per extract where there is one.
SOURCE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "order_items": [("order_id", "item_id")],
    "store_orders": [("order_id",)],
    "gift_card_usages": [("id",)],
    "customer_services": [("id",)],
    "stocks": [("store_id", "product_id")],
    "products": [("product_id", "extracted_on")],
    "stores": [("store_id", "extracted_on")],
    "staffs": [("staff_id", "extracted_on"), ("email", "extracted_on")],
    "customers": [("customer_id", "extracted_on")],
    "gift_cards": [("id", "extracted_on")],
}

# Foreign keys (child table, column, parent table, column). ``cascade`` marks the keys
# along which a parent delete or key change propagates.
FOREIGN_KEYS = [
    ("products", "brand_id", "brands", "brand_id", True),
    ("products", "category_id", "categories", "category_id", True),
    ("staffs", "store_id", "stores", "store_id", True),
    ("staffs", "manager_id", "staffs", "staff_id", False),
    ("store_orders", "customer_id", "customers", "customer_id", True),
    ("store_orders", "store_id", "stores", "store_id", True),
    ("store_orders", "staff_id", "staffs", "staff_id", False),
    ("order_items", "order_id", "store_orders", "order_id", True),
    ("order_items", "product_id", "products", "product_id", True),
    ("stocks", "store_id", "stores", "store_id", True),
    ("stocks", "product_id", "products", "product_id", True),
    ("customer_services", "customer_id", "customers", "customer_id", False),
    ("gift_card_usages", "card", "gift_cards", "id", False),
    ("gift_card_usages", "customer", "customers", "customer_id", False),
]

# Warehouse tables. Some hold columns that later loads and corrections need but reports don't.
STATE_COLUMNS = {"fact_order_transactional": ("order_id", "product_id"),
                 "fact_staff_sale_accumulative": ("discount_sum", "discount_count")}
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": struct(("customer_id", LONG), ("first_name", STR), ("last_name", STR),
                           ("phone", STR), ("email", STR), ("street", STR), ("city", STR),
                           ("state", STR), ("zip_code", STR)),
    "dim_gift": struct(("id", LONG), ("gift_code", STR), ("amount", WHOLE), ("count", INT)),
    "dim_product": struct(("product_code", LONG), ("product_src_id", LONG),
                          ("product_name", STR), ("brand_id", LONG), ("brand_name", STR),
                          ("category_id", LONG), ("category_name", STR),
                          ("model_year", SHORT), ("list_price", PRICE),
                          ("start_date", DATE), ("finish_date", DATE),
                          ("current_flag", BOOL)),
    "dim_service_type": struct(("id", LONG), ("type", STR), ("description", STR)),
    "dim_staff": struct(("staff_id", LONG), ("first_name", STR), ("last_name", STR),
                        ("email", STR), ("active", SHORT), ("store_id", LONG),
                        ("manager_id", LONG), ("manager_first_name", STR),
                        ("manager_last_name", STR), ("original_phone", STR),
                        ("effective_date", DATE), ("current_phone", STR)),
    "dim_store": struct(("store_id", LONG), ("store_name", STR), ("phone", STR),
                        ("email", STR), ("street", STR), ("city", STR), ("state", STR),
                        ("zip_code", STR)),
    "fact_customer_gift_card_factless": struct(("customer_id", LONG), ("gift_id", LONG),
                                               ("date", DATE)),
    "fact_order_transactional": struct(
        ("store_id", LONG), ("staff_id", LONG), ("customer_id", LONG),
        ("product_code", LONG), ("ordered_date", DATE), ("required_date", DATE),
        ("product_count", INT), ("item_income_without_discount", PRICE),
        ("discount_rate", RATE), ("discount_amount", PRICE),
        ("sale_income_with_discount", PRICE), ("order_id", LONG), ("product_id", LONG)),
    "fact_product_daily": struct(("store_id", LONG), ("product_code", LONG), ("date", DATE),
                                 ("stock_quantity", INT), ("sale_count", LONG),
                                 ("sale_income", TOTAL)),
    "fact_service_transactional": struct(("customer_id", LONG), ("date", DATE),
                                         ("service_type", LONG), ("service_cost", WHOLE)),
    "fact_staff_sale_accumulative": struct(
        ("staff_id", LONG), ("total_sale", TOTAL), ("total_sold_item_count", LONG),
        ("total_registered_order_count", LONG), ("avg_discount_rate", RATE),
        ("discount_sum", T.DecimalType(38, 2)), ("discount_count", LONG)),
    "erased_customers": struct(("customer_id", LONG), ("erased_on", DATE), ("visits_cleared", LONG)),
    "logs": struct(("date", TS), ("table_name", STR), ("status", SHORT), ("text", STR)),
}

# Tables whose files hold other columns than their rows. Most products sell on few days, so the daily snapshot
# keeps a month of a stock row together: its days from ``date`` to ``until`` and the sales of those that have any.
FOLDED_SCHEMAS: dict[str, T.StructType] = {
    "fact_product_daily": struct(
        ("store_id", LONG), ("product_code", LONG), ("stock_quantity", INT), ("date", DATE), ("until", DATE),
        ("by_day", T.MapType(DATE, struct(("sale_count", LONG), ("sale_income", TOTAL))))),
}
