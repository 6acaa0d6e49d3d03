"""Readers and writers: Parquet tables, CSV exports, manifests, versioned tables and run folders."""
