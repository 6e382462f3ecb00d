"""Multi-stage pipelines that publish tables and files."""
