"""Readers for raw extracts and writers for tables, reports and findings."""
