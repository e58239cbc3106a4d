"""Payment-card analytics on Spark: feed ingestion, audits, reports, fraud detection and models."""

__version__ = "0.1.0"
