"""Readers and writers: feed files, checksums, versioned tables, JDBC."""
