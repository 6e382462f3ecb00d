"""Source table schemas and readers, and storage for job output tables."""
