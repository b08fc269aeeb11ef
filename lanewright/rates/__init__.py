"""Freight quote ingestion, lane aggregation, rate updates and audits."""
