"""The star schema: five dimensions and one fact table, loaded from staged master rows."""
