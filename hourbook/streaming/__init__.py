"""Incrementally maintained streaming tables that handle late and out-of-order data."""
