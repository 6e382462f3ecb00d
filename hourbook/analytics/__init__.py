"""Reports on revenue, order forms and task workflow."""
