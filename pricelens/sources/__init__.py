"""Readers and writers: stored tables, landed payloads, pages, files, lakes, JDBC."""
