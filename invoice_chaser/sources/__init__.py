"""Readers and writers for export files, workbooks, databases and stored tables."""
