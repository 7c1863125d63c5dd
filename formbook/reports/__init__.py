"""Analyst reports: data quality audits, betting angles, sire tables and statistical estimates."""
