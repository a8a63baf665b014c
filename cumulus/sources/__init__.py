"""Readers and writers: named tables in a folder, wide day-per-column files, map
feature collections, spreadsheet workbooks, relational sources and atomic table replace."""
