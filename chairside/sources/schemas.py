"""Explicit schemas for all stored tables. Schemas are never inferred from files."""

from collections.abc import Mapping

from chairside.functions.measures import MONEY, WHOLE_MONEY_TYPE

Schema = Mapping[str, str]

TIMESTAMP = "timestamp_ntz"

SALE_LINE_SCHEMA: Schema = {
    "checkout_date": TIMESTAMP,
    "transaction_id": "string",
    "appointment_date": TIMESTAMP,
    "item": "string",
    "transaction_type": "string",
    "source": "string",
    "qty": "bigint",
    "price": MONEY,
    "tax": MONEY,
    "tip": MONEY,
    "discount": MONEY,
    "amount_paid": MONEY,
    "client_id": "string",
    "stylist_id": "string",
}

APPOINTMENT_SCHEMA: Schema = {
    "appointment_id": "bigint",
    "client_id": "string",
    "stylist_id": "string",
    "requested_stylist_id": "string",
    "service_name": "string",
    "status": "string",
    "booked_at": TIMESTAMP,
    "start_at": TIMESTAMP,
    "duration_min": "bigint",
    "price": MONEY,
    "updated_at": TIMESTAMP,
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "workbook_files": {"file_name": "string", "content": "binary"},
    "report_rows": {
        "file_name": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "export_files": {
        "file_name": "string",
        "kind": "string",
        "header_row": "bigint",
        "data_rows": "bigint",
        "missing_headings": "array<string>",
        "dropped_columns": "bigint",
        "accepted": "boolean",
        "reason": "string",
    },
    "identity_map": {"entity": "string", "name_key": "string", "pseudo_id": "string"},
    "raw_transactions": {**SALE_LINE_SCHEMA, "load_date": "date"},
    "raw_customers": {
        "client_id": "string",
        "customer_since": TIMESTAMP,
        "last_visit": TIMESTAMP,
        "gender": "string",
        "online_booking": "string",
        "appts_booked": "bigint",
        "check_ins": "bigint",
        "lifetime_paid": MONEY,
        "no_shows_cancels": "string",
    },
    "raw_cancellations": {
        "client_id": "string",
        "stylist_id": "string",
        "appointment_date": TIMESTAMP,
        "status": "string",
        "status_changed_date": TIMESTAMP,
        "service_name": "string",
    },
    "raw_services": {
        "service_name": "string",
        "n_appointments": "bigint",
        "n_attendees": "bigint",
        "service_sales": MONEY,
        "addon_sales": MONEY,
        "cost_to_business": MONEY,
        "avg_sale": MONEY,
    },
    "appointments": APPOINTMENT_SCHEMA,
    "appointment_updates": {"update_id": "bigint", **APPOINTMENT_SCHEMA},
    "stylist_schedule": {
        "stylist_id": "string",
        "iso_weekday": "bigint",
        "hour_of_day": "bigint",
        "available_min": "bigint",
    },
    "outreach_contacts": {
        "client_id": "string",
        "contacted_at": TIMESTAMP,
        "channel": "string",
    },
    "fct_visits": {
        "client_id": "string",
        "visit_date": "date",
        "stylist_id": "string",
        "n_services": "bigint",
        "service_revenue": MONEY,
        "tips": MONEY,
        "total_paid": MONEY,
        "source": "string",
    },
    "fct_visit_category": {
        "client_id": "string",
        "visit_date": "date",
        "primary_category": "string",
        "revenue": MONEY,
    },
    "mart_client_retention": {
        "client_id": "string",
        "n_visits": "bigint",
        "first_visit": "date",
        "last_visit": "date",
        "days_since_last": "bigint",
        "typical_gap_days": "double",
        "lifetime_revenue": MONEY,
        "last_stylist": "string",
    },
    "mart_outreach": {
        "client_id": "string",
        "last_stylist": "string",
        "n_visits": "bigint",
        "last_visit": "date",
        "days_since_last": "bigint",
        "typical_gap_days": "double",
        "gap_ratio": "double",
        "lifetime_revenue": WHOLE_MONEY_TYPE,
    },
    "mart_service_cycles": {
        "primary_category": "string",
        "visits": "bigint",
        "median_days_to_next": "double",
        "pct_returned_within_year": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())
