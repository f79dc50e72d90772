"""Readers and writers: the claims file, catalog tables, layouts, bulk text, JDBC, files and the run log."""
