"""Reading and writing: source tables, layers, JSON landings and the paged feed."""

from strata.sources.tables import read_table
from strata.sources.layers import (
    path_exists, read_layer, write_layer, check_layer, scratch_dir, new_scratch_path,
)
from strata.sources.paged import read_pages
from strata.sources.web_feed import read_web_feed

__all__ = [
    "read_table", "path_exists", "read_layer", "write_layer", "check_layer",
    "scratch_dir", "new_scratch_path", "read_pages",
    "read_web_feed",
]
