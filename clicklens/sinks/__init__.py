"""Writers: text and JSON folders, catalog tables, JDBC and message topics."""
