"""Ingestion of archives into the seven warehouse tables, and maintenance of those tables."""
