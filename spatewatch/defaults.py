"""Default parameters that determine pipeline results. Jobs allow them to be overridden."""

from datetime import date

from spatewatch.functions.periods import Period

# Default region when no regions table is given: its rainfall bounding box, in degrees, and the
# western edge of its track bounding box. Files without a region column are assigned to it.
HOME_REGION = {
    "region_id": 1,
    "lat_min": 11.5,
    "lat_max": 18.5,
    "lon_min": 73.0,
    "lon_max": 78.6,
    "track_lon_min": 70.5,
}

# Models are trained on five years of data and score the following year.
TRAINING_PERIOD = Period.of_years(2019, 2023)
SCORED_YEAR = 2024
SCORED_PERIOD = Period.of_years(SCORED_YEAR)

# Window sizes, in rows, for the rolling rainfall sums rain3d, rain7d and rain10d.
ROLLING_SUM_WINDOWS = (3, 7, 10)

# A day is labelled as a flood if its rain7d is at or above this quantile of its own series.
FLOOD_QUANTILE = 0.9

# Heavy rainfall threshold per grid cell and time step, in millimetres.
HEAVY_RAIN_MM = 30.0

# Fill values for missing storm readings and storm-free days, in knots and millibars.
CALM_WIND = 0.0
CALM_PRESSURE = 1013.0

# Probabilities strictly above ALERT_THRESHOLD raise alerts; DECISION_THRESHOLD sets the 0/1 class.
ALERT_THRESHOLD = 0.7
DECISION_THRESHOLD = 0.5

# The outlook covers its start date and the next six days.
OUTLOOK_DAYS = 7
OUTLOOK_DATE = date(2024, 7, 15)

SEED = 42
