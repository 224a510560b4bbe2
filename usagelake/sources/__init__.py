"""Readers and writers: Parquet tables, CSV and text files, JDBC and Kafka."""
