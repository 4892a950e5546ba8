"""Readers and writers for source tables, CSV exports, and the bronze, silver and gold layers."""
