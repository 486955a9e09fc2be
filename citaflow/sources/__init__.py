"""Typed readers and writers for the store tables, request log and exports."""
