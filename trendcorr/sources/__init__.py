"""Input tables, catalog tables, JDBC, web pages and HTML extraction."""
