"""Predictive models trained on historical tasks and order forms."""
