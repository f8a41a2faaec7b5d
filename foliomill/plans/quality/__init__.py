"""Validity and completeness reports for the raw tables and the feature table."""
