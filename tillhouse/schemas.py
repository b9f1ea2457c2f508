"""Schemas of the shop's tables. Ids and dates arrive in the feeds as strings and are stored as strings."""

FEED_NAMES = ("profile", "transaction")

SOURCE_OBJECTS_SCHEMA = (
    "object_name string, feed string, uploaded_at timestamp, content string"
)

RAW_FILES_SCHEMA = (
    "file_id bigint, object_name string, feed string, landed_at timestamp"
)

LINES_SCHEMA = "file_id bigint, line_no bigint, landed_at timestamp, line string"

PROFILES_SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, signup_date string, "
    "year string, month string, day string"
)

TRANSACTIONS_SCHEMA = (
    "transaction_id string, customer_id string, transaction_date string, amount double, category string, "
    "is_large_transaction boolean, year string, month string, day string"
)

SCHEMAS_BY_TABLE = {
    "source_objects": SOURCE_OBJECTS_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "profile_lines": LINES_SCHEMA,
    "transaction_lines": LINES_SCHEMA,
    "stored_profiles": PROFILES_SCHEMA,
    "stored_transactions": TRANSACTIONS_SCHEMA,
}
