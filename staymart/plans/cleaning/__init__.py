"""Pipeline from landing files to the master dataset: ingest, geocode, enrich, backfill, export."""
