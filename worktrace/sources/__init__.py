"""Readers and writers: log folders, text, CSV reports, JDBC, the warehouse load."""
