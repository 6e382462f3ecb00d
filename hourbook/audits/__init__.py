"""Data quality checks that catch source data errors before they affect invoices."""
