"""Explicit schemas for all input tables. Skipping inference saves a scan and keeps types stable."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

MONEY = "decimal(12,2)"

CARD_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))

SCHEMAS: dict[str, dict[str, str]] = {
    "account_transactions": {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "transaction_time": "timestamp",
        "amount": MONEY,
        "transaction_type": "string",
        "is_fraud": "int",
        "is_recovered": "int",
        "flagged_time": "timestamp",
        "resolved_time": "timestamp",
        "loaded_at": "timestamp",
    },
    "fraud_alerts": {
        "alert_id": "bigint",
        "transaction_id": "bigint",
        "transaction_type": "string",
        "amount": MONEY,
        "alert_date": "timestamp",
        "alert_outcome": "string",
        "fraud_score": "double",
        "case_id": "bigint",
        "priority_tier": "string",
        "opened_at": "timestamp",
        "resolved_at": "timestamp",
    },
    "case_events": {
        "alert_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp",
        "priority_tier": "string",
    },
    "chargebacks": {
        "chargeback_id": "bigint",
        "transaction_id": "bigint",
        "chargeback_amount": MONEY,
        "is_recovered": "int",
        "filed_at": "timestamp",
    },
    "card_payments": {
        "payment_id": "bigint",
        "time_s": "bigint",
        **dict.fromkeys(CARD_COMPONENTS, "double"),
        "amount": "double",
        "class_label": "int",
    },
    "user_sessions": {
        "session_id": "string",
        "session_date": "date",
        "acquisition_channel": "string",
        "viewed_product": "int",
        "added_to_cart": "int",
        "checkout_started": "int",
        "order_placed": "int",
        "cart_value": MONEY,
    },
    "shop_customers": {
        "customer_id": "bigint",
        "customer_unique_id": "bigint",
        "customer_city": "string",
        "customer_state": "string",
        "acquisition_channel": "string",
    },
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "order_items": {
        "order_id": "bigint",
        "order_item_id": "int",
        "product_id": "bigint",
        "seller_id": "bigint",
        "price": MONEY,
        "freight_value": MONEY,
    },
    "order_reviews": {
        "review_id": "bigint",
        "order_id": "bigint",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
    },
    "ab_test_assignments": {
        "user_id": "bigint",
        "test_variant": "string",
        "test_name": "string",
        "assigned_at": "timestamp",
    },
    "retail_lines": {
        "invoice": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "int",
        "invoice_date": "timestamp",
        "price": "double",
        "customer_id": "bigint",
        "country": "string",
    },
    "telco_customers": {
        "customer_id": "bigint",
        "gender": "string",
        "senior_citizen": "int",
        "partner": "string",
        "dependents": "string",
        "tenure": "int",
        "phone_service": "string",
        "multiple_lines": "string",
        "internet_service": "string",
        "online_security": "string",
        "online_backup": "string",
        "device_protection": "string",
        "tech_support": "string",
        "streaming_tv": "string",
        "streaming_movies": "string",
        "contract": "string",
        "paperless_billing": "string",
        "payment_method": "string",
        "monthly_charges": "double",
        "total_charges": "string",
        "churn": "string",
    },
}

# Maps alternative CSV headers (lowercase) to their canonical column names.
HEADING_ALIASES = {"time": "time_s", "class": "class_label"}

# Columns that some exports do not have; they are read as null.
OPTIONAL_COLUMNS = {"payment_id", "acquisition_channel"}


def validate_required_columns(
    location: str, expected: Iterable[str], actual: Iterable[str]
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the source."""
    if missing := set(expected) - {name.lower() for name in actual} - OPTIONAL_COLUMNS:
        raise ValueError(f"{location} lacks the columns {', '.join(sorted(missing))}")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
