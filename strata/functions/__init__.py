"""Column expressions. All are built from Spark SQL functions, so they run in
whole-stage code generation and do not depend on session settings such as ANSI
mode."""

from strata.functions.cleanse import cleanse, normalize_phone, to_coordinate, trim_spaces
from strata.functions.compare import change_key, differs, null_safe_differs
from strata.functions.geo import haversine_m, in_range, EARTH_RADIUS_M
from strata.functions.text import digit_count, name_key, website_host

__all__ = [
    "cleanse", "normalize_phone", "to_coordinate", "trim_spaces",
    "change_key", "differs", "null_safe_differs",
    "haversine_m", "in_range", "EARTH_RADIUS_M",
    "digit_count", "name_key", "website_host",
]
