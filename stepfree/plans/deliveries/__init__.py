"""Audits of the publisher's raw deliveries, before ingestion into bronze."""
