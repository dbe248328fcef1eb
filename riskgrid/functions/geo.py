"""Grid snapping and distances in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge of a grid cell in degrees.
CELL_SIZE = 0.02


def cell_index(coord: Column, size: float = CELL_SIZE) -> Column:
    """Nearest multiple of ``size``, counted in cells; exact halves go to even.

    The division is done in double precision and ``rint`` rounds half to even,
    so 28.63 / 0.02 = 1431.5 lands on 1432.
    """
    return F.rint(coord.cast("double") / F.lit(float(size))).cast("bigint")


def cell_centre(index: Column, size: float = CELL_SIZE) -> Column:
    """Coordinate of a cell index, as the double product index * size."""
    return index.cast("double") * F.lit(float(size))


def manhattan(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """|lat1 - lat2| + |lon1 - lon2| in degrees."""
    return F.abs(lat1 - lat2) + F.abs(lon1 - lon2)
