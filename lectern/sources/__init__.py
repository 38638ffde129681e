"""Readers and writers: raw tables, CSV, workbooks, JDBC and file sinks."""
