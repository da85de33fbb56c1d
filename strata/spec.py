"""Column layout of the brewery layers and the run log.

The feed delivers sixteen text fields per brewery. ``id`` is the merge key;
the fifteen others are the tracked attributes. Silver keeps fourteen of them
(``street`` is dropped) with typed coordinates, plus an update stamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a feed record, in bronze column order.
FEED_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# Attributes compared by change detection: every feed field but the key.
ATTRIBUTES = FEED_COLUMNS[1:]

# Coordinates compare with '0' standing in for null; all other attributes with ''.
COORDINATES = ("latitude", "longitude")

# Silver column order: key, fourteen attributes, update stamp.
SILVER_COLUMNS = [
    "id", "address_1", "address_2", "address_3", "brewery_type", "city", "latitude",
    "longitude", "name", "phone", "postal_code", "state", "state_province",
    "website_url", "country", "update_timestamp",
]
SILVER_ATTRIBUTES = SILVER_COLUMNS[1:-1]

# Text columns whose leading and trailing spaces silver removes.
TRIMMED = [
    "country", "address_1", "address_2", "address_3", "city", "state",
    "state_province", "brewery_type", "name",
]

# Fields the location counts need; a null in any of them fails the silver gate.
REQUIRED = ["country", "id", "state", "city", "brewery_type"]

# Gold hierarchy, coarse to fine.
LOCATION = ["country", "state", "city", "brewery_type"]

# Partition column of every layer.
PARTITION = "country"

START, END, UPDATED = "start_timestamp", "end_timestamp", "update_timestamp"

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField(START, T.TimestampNTZType()), T.StructField(END, T.TimestampNTZType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in COORDINATES else T.StringType())
        for c in SILVER_COLUMNS[:-1]
    ]
    + [T.StructField(UPDATED, T.TimestampNTZType())]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOCATION] + [T.StructField("count", T.LongType())]
)


def null_stand_in(column: str) -> str:
    """Value a null compares equal to in change detection."""
    return "0" if column in COORDINATES else ""
