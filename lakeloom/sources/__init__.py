"""Readers: Parquet tables, header CSV, fixed-schema JSON, JDBC slices and topics."""
