"""Writers: the bronze table, gold publishing, the silver view, raw files, JDBC."""
