"""Table definitions for the warehouse's star schema.

::

    dim_country <-- dim_city <-- fact_listings --> dim_room_type, dim_host, dim_day_type
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from staymart.model import INDICATORS, MEASURE_TYPES


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table whose members are identified by their own label columns plus those of their parent."""

    subject: str
    own_labels: Mapping[str, str]
    parent: Dimension | None = None
    attributes: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"dim_{self.subject}"

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def labels(self) -> list[str]:
        """The columns that identify a member in a staged row."""
        return [*self.own_labels, *(self.parent.labels if self.parent else [])]

    @property
    def natural_key(self) -> list[str]:
        """The columns that uniquely identify a member in the stored table."""
        return [*self.own_labels, *([self.parent.key] if self.parent else [])]

    @property
    def columns(self) -> dict[str, str]:
        parent_key = {self.parent.key: "bigint"} if self.parent else {}
        return {self.key: "bigint", **self.own_labels, **parent_key, **self.attributes}


COUNTRY = Dimension(
    "country",
    {"country": "string"},
    attributes={name: dtype.simpleString() for name, dtype in INDICATORS.items()},
)
CITY = Dimension("city", {"city": "string"}, parent=COUNTRY)
ROOM_TYPE = Dimension(
    "room_type",
    {"room_type": "string", "room_shared": "boolean", "room_private": "boolean"},
)
HOST = Dimension(
    "host",
    {
        "host_is_superhost": "boolean",
        "is_multi_listing": "boolean",
        "is_business_listing": "boolean",
    },
)
DAY_TYPE = Dimension("day_type", {"day_type": "string"})

DIMENSIONS = (COUNTRY, CITY, ROOM_TYPE, HOST, DAY_TYPE)
FACT_DIMENSIONS = (CITY, ROOM_TYPE, HOST, DAY_TYPE)
LABEL_COLUMNS = [label for dimension in DIMENSIONS for label in dimension.own_labels]

FACT_TABLE = "fact_listings"
FACT_KEY = "listing_key"
MEASURES = [
    "price",
    "person_capacity",
    "bedrooms",
    "cleanliness_rating",
    "guest_satisfaction_overall",
    "dist",
    "metro_dist",
    "lat",
    "lng",
    "attr_index",
    "attr_index_norm",
    "rest_index",
    "rest_index_norm",
]


def get_staged_column(measure: str) -> str:
    """Return the name of a measure's source column in the staged data."""
    return "real_sum" if measure == "price" else measure


def _measure_type(measure: str) -> str:
    return (
        "int"
        if measure == "bedrooms"
        else MEASURE_TYPES[get_staged_column(measure)].simpleString()
    )


FACT_COLUMNS = (
    {FACT_KEY: "bigint"}
    | {dimension.key: "bigint" for dimension in FACT_DIMENSIONS}
    | {measure: _measure_type(measure) for measure in MEASURES}
)
TABLE_SCHEMAS = {dimension.name: dimension.columns for dimension in DIMENSIONS} | {
    FACT_TABLE: FACT_COLUMNS
}
