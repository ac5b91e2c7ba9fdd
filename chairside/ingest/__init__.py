"""Ingest the booking system's report exports into typed, pseudonymized tables.

All steps operate on a *grid*: one row per sheet row, with ``file_name``, a 0-based ``row_no`` that is unique
within the file, and ``cells``, an array of strings starting at column A.
"""
