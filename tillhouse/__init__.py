"""Tillhouse: Spark ingestion, data marts and analytics for a retail chain's sales and stock."""
