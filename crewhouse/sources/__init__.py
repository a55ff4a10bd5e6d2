"""Readers for CSV landing directories, the message topic, word list files and Parquet extracts."""
