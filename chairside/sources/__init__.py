"""Readers and writers for tables with explicit schemas, workbook directories, CSV tabs and incremental tables."""
