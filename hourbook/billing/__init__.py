"""Billing rules for ordered hours, delivered work and revenue."""
