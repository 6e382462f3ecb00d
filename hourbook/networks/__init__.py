"""Graph analysis of the relationships between accounts, order forms and users."""
