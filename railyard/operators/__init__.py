"""Relational operators: staging, enrichment, reports and data-quality checks."""
