"""Default parameters of the jobs.

Operators never read the wall clock: dates are parameters. The default reporting
date suits the bundled examples and tests; a scheduled run passes its own.
"""

from __future__ import annotations

from datetime import date

REPORT_DATE = date(2024, 9, 10)
CLEARING_START_YEAR = 2010
CLEARING_END_YEAR = date.today().year - 1  # a year is released in the one after it

WEEKLY_FIRE_THRESHOLD = 1000      # weekly count that flags a week
TRAILING_FIRE_THRESHOLD = 500     # trailing-window count that raises an alert
TRAILING_DAYS = 7                 # trailing window reaches back this many days
MAP_DAYS = 30                     # fire map looks back this many days
MAP_POINTS = 5000                 # fire map shows at most this many points
GRID_CELL_DEG = 0.5               # heat-map cell size in degrees
YARDSTICK_KM2 = 5765.0            # reference cleared area for the headline ratio

# Fire region box (degrees, bounds included).
BOX_LON = (-60.0, -41.0)
BOX_LAT = (-24.0, -2.0)
