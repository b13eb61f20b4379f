"""Writers: file snapshots, partitioned catalog tables and JDBC databases."""
