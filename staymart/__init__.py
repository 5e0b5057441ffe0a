"""Staymart: Spark pipelines that build a star schema and price reports from rental-listing files."""
