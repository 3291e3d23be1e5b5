"""Incremental loads that apply the change feed to existing tables without a full rebuild."""
