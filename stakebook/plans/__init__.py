"""Batch jobs and queries, one package per domain. Each entry point takes a SparkSession and a data folder."""
