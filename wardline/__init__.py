"""Spark jobs for hospital records: validated loading, derived columns, encryption, stay-feed replay and reports."""
