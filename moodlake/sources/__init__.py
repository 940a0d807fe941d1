"""Readers and writers for topics, Parquet layers, lexicons and scratch tables."""
