"""Source table schemas. Amounts are in dollars; timestamps are timezone-naive UTC."""

# One row per payment attempt message. A transaction can have multiple messages.
PAYMENTS = """
    transaction_id string, customer_id bigint, transaction_date timestamp_ntz, amount double,
    customer_type string, product string, payment_status string, payment_method string,
    region string, device_type string, error_message string, received_at timestamp_ntz
"""

# Schemas for a single weekly sales file and for the combined feed of all such files.
SALES_COLUMNS = ("customer_id", "order_id", "amount", "date", "segment")
SALES_FILE = ", ".join(f"{name} string" for name in SALES_COLUMNS)
ORDER_FEED = f"source_file string, {SALES_FILE}"

# A landing folder: one row per file.
UPLOAD_FILES = "file_name string, uploaded_at timestamp_ntz, content binary"

# Manually entered purchase forms; row_no is unique and gives the entry order.
INTAKE_RECORDS = """
    row_no bigint, customer_id bigint, customer_name string, email string, phone string,
    age bigint, birth_date string, city string, customer_segment string, product_category string,
    transaction_date string, amount string, price double, is_active string, signup_date string,
    start_date string, end_date string, status_date date, notes string
"""

# Warehouse picking runs.
PICK_LOGS = (
    "order_id bigint, station string, pick_duration_seconds bigint, item_count bigint"
)

# One row per customer; churn is 1 if churned, 0 if retained, otherwise null.
CRM_CUSTOMERS = """
    customer_id bigint, customer_name string, customer_type string, industry string,
    country string, signup_date date, deleted_at timestamp_ntz, product string, age bigint,
    revenue double, lifetime_value double, support_tickets bigint, first_response_hours double,
    retention_days bigint, engagement double, transactions_per_month bigint,
    satisfaction_score double, churn int
"""

# Orders, line items and the product catalog; the first column of each is its unique key.
CUSTOMER_ORDERS = """
    order_id bigint, customer_id bigint, order_date date, order_amount double, order_status string
"""
ORDER_ITEMS = """
    item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double
"""
PRODUCTS = "product_id bigint, product_name string, category string, unit_price double"

# Signups: one row per user who started signup, with a 0/1 flag per funnel stage.
# Logins: one row per login.
SIGNUPS = """
    user_id bigint, created_at timestamp_ntz, email_verified_at timestamp_ntz,
    first_purchase_at timestamp_ntz, signup_completed int, email_entered int,
    password_created int, email_verified int, payment_added int, first_purchase int
"""
LOGINS = "login_id bigint, user_id bigint, login_date date"

# Daily metrics reported by outlets; a resubmitted report is an exact duplicate.
DAILY_REPORTS = """
    outlet_id bigint, date date, daily_revenue double, transaction_count bigint, signup_rate bigint
"""

# Null-safe SQL predicates for the statuses used in reports.
SUCCEEDED = "payment_status <=> 'Success'"
FAILED = "payment_status <=> 'Failed'"
COMPLETED = "order_status <=> 'completed'"

TABLE_SCHEMAS = {
    "payments": PAYMENTS,
    "order_feed": ORDER_FEED,
    "upload_files": UPLOAD_FILES,
    "partner_files": UPLOAD_FILES,
    "intake_records": INTAKE_RECORDS,
    "pick_logs": PICK_LOGS,
    "crm_customers": CRM_CUSTOMERS,
    "customer_orders": CUSTOMER_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "signups": SIGNUPS,
    "logins": LOGINS,
    "daily_reports": DAILY_REPORTS,
}
