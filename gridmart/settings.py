"""Names, defaults and bounds shared by every job.

Everything here is a default: jobs take these as parameters so that another
region, variable set or era scheme needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# The eight gridded variables loaded into the fact table, in archive order.
FACT_VARIABLES = (
    "snow_density",
    "air_pressure_at_mean_sea_level",
    "dew_point_temperature_at_2_metres",
    "eastward_wind_at_10_metres",
    "eastward_wind_at_100_metres",
    "northward_wind_at_10_metres",
    "northward_wind_at_100_metres",
    "air_temperature_at_2_metres",
)

# Variables the archive publishes but the fact table does not hold.
EXTRA_ARCHIVE_VARIABLES = (
    "sea_surface_temperature",
    "precipitation_amount_1hour_accumulation",
)

ARCHIVE_VARIABLES = FACT_VARIABLES + EXTRA_ARCHIVE_VARIABLES

# Measure columns of the fact table, in stored column order.
FACT_MEASURES = (
    "eastward_wind_at_100_metres",
    "eastward_wind_at_10_metres",
    "northward_wind_at_100_metres",
    "northward_wind_at_10_metres",
    "air_pressure_at_mean_sea_level",
    "air_temperature_at_2_metres",
    "dew_point_temperature_at_2_metres",
    "snow_density",
)

WIND_COLUMNS = (
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_speed_100m",
    "wind_direction_100m",
)

FACT_KEY = ("ts", "lat", "lon")
CELL_KEY = ("time0", "lat", "lon")
FACT_COLUMNS = FACT_KEY + FACT_MEASURES + WIND_COLUMNS
PARTITION_COLUMNS = ("era", "year", "month")

# (u, v) component columns per height, with the derived column names.
WIND_HEIGHTS = (
    ("10m", "eastward_wind_at_10_metres", "northward_wind_at_10_metres"),
    ("100m", "eastward_wind_at_100_metres", "northward_wind_at_100_metres"),
)

# Values at or above this magnitude are undecoded fill values, not data.
FILL_THRESHOLD = 1e30

# Gate thresholds: more than MIN_ROWS timestamps, and MIN_DAYS..MAX_DAYS dates.
MIN_ROWS = 10_000
MIN_DAYS = 28
MAX_DAYS = 31



@dataclass(frozen=True)
class Box:
    """A latitude/longitude box with all four edges inclusive; no wrap."""

    lat_min: float = -50.0
    lat_max: float = 10.0
    lon_min: float = 100.0
    lon_max: float = 150.0


DEFAULT_BOX = Box()


@dataclass(frozen=True)
class Era:
    """A time range [start, end) stored under its own partition folder."""

    name: str
    start: datetime
    end: datetime


def _era(first_year: int, last_year: int) -> Era:
    return Era(
        f"{first_year}-{last_year}",
        datetime(first_year, 1, 1, 0, 0, 0),
        datetime(last_year, 12, 31, 23, 59, 59),
    )


# Range partitions of the fact table. Each upper bound is exclusive, so the
# last second of every era's final day belongs to no era.
DEFAULT_ERAS = (
    _era(1949, 1987),
    _era(1988, 1995),
    _era(1996, 2003),
    _era(2004, 2011),
    _era(2012, 2019),
    _era(2020, 2029),
)
