"""Readers and writers: Parquet tables, snapshots, files, catalogs, JDBC, hashes."""
