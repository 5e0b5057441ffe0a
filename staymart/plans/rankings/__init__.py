"""Extraction of country indicators from the ranking tables in stored web pages."""
