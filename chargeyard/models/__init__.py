"""Warehouse table models, each defined as a lazy DataFrame transformation.

Full builds, nightly loads and streaming jobs all share these functions, on all rows or a subset.
"""

SLOT = "timestamp_15min"
SLOT_KEY = ("station_id", SLOT)
