"""Schemas for the input tables. All monetary amounts and weights use exact decimal types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

UNIT_PRICE = DecimalType(12, 2)
UNIT_WEIGHT = DecimalType(8, 3)
TOTAL_PRICE = DecimalType(14, 2)
TOTAL_WEIGHT = DecimalType(12, 3)

PENDING = "pending"
COMPLETED = "completed"

MEMBERS = (
    StructType()
    .add("member_id", LongType(), nullable=False)
    .add("membership_id", StringType(), nullable=False)
    .add("first_name", StringType(), nullable=False)
    .add("last_name", StringType(), nullable=False)
    .add("email", StringType(), nullable=False)
    .add("date_of_birth", DateType(), nullable=False)
    .add("mobile_no", StringType(), nullable=False)
    .add("above_18", BooleanType(), nullable=False)
    .add("loaded_at", TimestampType(), nullable=False)
)

CATALOG_ITEMS = (
    StructType()
    .add("item_id", LongType(), nullable=False)
    .add("item_name", StringType(), nullable=False)
    .add("manufacturer_name", StringType(), nullable=False)
    .add("cost", UNIT_PRICE, nullable=False)
    .add("weight_kg", UNIT_WEIGHT, nullable=False)
)

PURCHASES = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("member_id", LongType(), nullable=False)
    .add("transaction_ts", TimestampType(), nullable=False)
    .add("total_price", TOTAL_PRICE, nullable=False)
    .add("total_weight_kg", TOTAL_WEIGHT, nullable=False)
    .add("status", StringType(), nullable=False)
    .add("completed_at", TimestampType())
)

PURCHASE_LINES = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("item_id", LongType(), nullable=False)
    .add("quantity", IntegerType(), nullable=False)
    .add("unit_price", UNIT_PRICE, nullable=False)
    .add("unit_weight_kg", UNIT_WEIGHT, nullable=False)
)

DROP_FILES = (
    StructType()
    .add("file_path", StringType(), nullable=False)
    .add("landed_at", TimestampType(), nullable=False)
    .add("content", StringType(), nullable=False)
)

APPLICATIONS = (
    StructType()
    .add("application_id", LongType(), nullable=False)
    .add("drop_hour", TimestampType(), nullable=False)
    .add("landed_at", TimestampType(), nullable=False)
    .add("name", StringType())
    .add("email", StringType())
    .add("date_of_birth", StringType())
    .add("mobile_no", StringType())
)

BASKET_LINES = (
    StructType()
    .add("membership_id", StringType())
    .add("basket_ts", TimestampType())
    .add("item_name", StringType())
    .add("quantity", IntegerType())
    .add("received_at", TimestampType(), nullable=False)
)

ITEM_CHANGES = (
    StructType()
    .add("change_id", LongType(), nullable=False)
    .add("statement_id", LongType(), nullable=False)
    .add("changed_at", TimestampType(), nullable=False)
    .add("op", StringType(), nullable=False)
    .add("item_id", LongType())
    .add("item_name", StringType())
    .add("manufacturer_name", StringType())
    .add("cost", UNIT_PRICE)
    .add("weight_kg", UNIT_WEIGHT)
)

PURCHASE_UPDATES = (
    StructType()
    .add("update_id", LongType(), nullable=False)
    .add("updated_at", TimestampType(), nullable=False)
    .add("transaction_id", LongType())
    .add("new_status", StringType())
    .add("new_member_id", LongType())
    .add("new_total_price", TOTAL_PRICE)
    .add("new_total_weight_kg", TOTAL_WEIGHT)
)

_TARGET = StructType().add("table_name", StringType()).add("column_name", StringType())

ACCESS_LOG = (
    StructType()
    .add("log_id", LongType(), nullable=False)
    .add("logged_at", TimestampType(), nullable=False)
    .add("user_name", StringType(), nullable=False)
    .add("verb", StringType(), nullable=False)
    .add("role_name", StringType())
    .add("targets", ArrayType(_TARGET))
)

_BROKER_POSITION = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("offset_no", LongType())
)

IMAGE_UPLOADS = (
    StructType()
    .add("upload_id", LongType(), nullable=False)
    .add("object_key", StringType(), nullable=False)
    .add("uploader_id", LongType())
    .add("channel", StringType(), nullable=False)
    .add("uploaded_at", TimestampType(), nullable=False)
    .add("received_at", TimestampType(), nullable=False)
    .add("content_type", StringType())
    .add("content", BinaryType())
    .add("broker", _BROKER_POSITION)
)

IMAGE_ATTEMPTS = (
    StructType()
    .add("attempt_id", LongType(), nullable=False)
    .add("upload_id", LongType(), nullable=False)
    .add("started_at", TimestampType(), nullable=False)
    .add("finished_at", TimestampType())
    .add("outcome", StringType())
    .add("error_text", StringType())
)

SCHEMAS = {
    "members": MEMBERS,
    "catalog_items": CATALOG_ITEMS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "drop_files": DROP_FILES,
    "applications": APPLICATIONS,
    "basket_lines": BASKET_LINES,
    "item_changes": ITEM_CHANGES,
    "purchase_updates": PURCHASE_UPDATES,
    "access_log": ACCESS_LOG,
    "image_uploads": IMAGE_UPLOADS,
    "image_attempts": IMAGE_ATTEMPTS,
}

# Dependency order: parent tables come before the tables that reference them.
WAREHOUSE_TABLES = ("members", "catalog_items", "purchases", "purchase_lines")
