"""Skew-resistant DataFrame operations that are independent of billing logic."""
