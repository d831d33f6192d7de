"""Writers: single-file reports, partitioned tables, JSON arrays, JDBC and topics."""
