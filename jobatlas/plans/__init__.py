"""Batch jobs that load and maintain the warehouse and the reporting store."""
