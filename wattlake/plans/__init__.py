"""Data lake pipeline steps: export ingestion, staging, cataloging and reporting."""
