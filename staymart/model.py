"""Column names and types for listings at each stage, from the landing files to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import DecimalType

LISTING_COLUMNS = {
    "real_sum": "double",
    "room_type": "string",
    "room_shared": "boolean",
    "room_private": "boolean",
    "person_capacity": "double",
    "host_is_superhost": "boolean",
    "multi": "int",
    "biz": "int",
    "cleanliness_rating": "double",
    "guest_satisfaction_overall": "double",
    "bedrooms": "int",
    "dist": "double",
    "metro_dist": "double",
    "attr_index": "double",
    "attr_index_norm": "double",
    "rest_index": "double",
    "rest_index_norm": "double",
    "lng": "double",
    "lat": "double",
}

# Country indicators and their warehouse types, grouped by source ranking.
COST_INDICATORS = {
    "cost_of_living_index": DecimalType(6, 2),
    "rent_index": DecimalType(6, 2),
    "groceries_index": DecimalType(6, 2),
    "restaurant_price_index": DecimalType(6, 2),
}
HAPPINESS_INDICATORS = {
    "happiness_score": DecimalType(5, 3),
    "gdp_per_capita": DecimalType(6, 3),
}
INDICATORS = COST_INDICATORS | HAPPINESS_INDICATORS

MASTER_COLUMNS = (
    LISTING_COLUMNS
    | {"day_type": "string", "city": "string", "country": "string"}
    | dict.fromkeys(INDICATORS, "double")
)
RAW_COLUMNS = {
    "row_id": "bigint",
    "source_path": "string",
    "row_no": "bigint",
} | LISTING_COLUMNS
STAGED_COLUMNS = {
    "stage_id": "bigint",
    "batch_no": "int",
    "scraped_at": "timestamp_ntz",
} | MASTER_COLUMNS
PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}

# Warehouse types of the listing measures, keyed by staging column name.
MEASURE_TYPES = {
    "real_sum": DecimalType(10, 2),
    "person_capacity": DecimalType(4, 1),
    "cleanliness_rating": DecimalType(4, 2),
    "guest_satisfaction_overall": DecimalType(5, 2),
    "dist": DecimalType(8, 4),
    "metro_dist": DecimalType(8, 4),
    "lat": DecimalType(9, 6),
    "lng": DecimalType(9, 6),
    "attr_index": DecimalType(10, 4),
    "attr_index_norm": DecimalType(10, 4),
    "rest_index": DecimalType(10, 4),
    "rest_index_norm": DecimalType(10, 4),
}
PRICE_TYPE = MEASURE_TYPES["real_sum"]

# Maximum length, in code points, that the warehouse accepts for each label column.
MAX_LABEL_LENGTHS = {"country": 100, "city": 100, "room_type": 50, "day_type": 10}

# Table column name to CSV header, for the columns where the two differ.
FILE_HEADERS = {
    "real_sum": "realSum",
    "cost_of_living_index": "Cost of Living Index",
    "rent_index": "Rent Index",
    "groceries_index": "Groceries Index",
    "restaurant_price_index": "Restaurant Price Index",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
