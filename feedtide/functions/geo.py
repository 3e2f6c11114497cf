"""Column expressions for the coordinates attached to posts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_position(geo: Column) -> Column:
    """Check that ``geo`` is in range and not (0, 0), which devices send without a GPS fix."""
    in_range = geo["lat"].between(-90, 90) & geo["lon"].between(-180, 180)
    return F.coalesce(in_range & ((geo["lat"] != 0) | (geo["lon"] != 0)), F.lit(False))


def grid_cell_columns(geo: Column) -> list[Column]:
    """Return the south-west corner of the one-degree grid cell as ``cell_lat`` and ``cell_lon``.

    Both are null if the position is invalid.
    """
    is_valid = is_valid_position(geo)
    return [
        F.when(is_valid, F.floor(geo[axis]).cast("int")).alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
