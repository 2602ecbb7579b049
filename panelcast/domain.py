"""Keys and business constants of the vehicle registration data."""

from datetime import date

# Each office has its own timeline. ``date_no`` is the office's masked index of a day with
# registrations, and ``date_t`` is the actual calendar date.
OFFICE = ["office_id"]
DAY_KEY = ["office_id", "date_no"]
SERIES_KEY = ["office_id", "brand"]
COUNT_KEY = ["office_id", "date_no", "brand"]
PANEL_KEY = ["office_id", "date_t", "brand"]

# The values of ``day_of_week``, from Monday to Sunday.
WEEKDAYS = range(1, 8)

# Brand codes, and groups of brands with similar count patterns.
BRANDS = range(1, 11)
BRAND_GROUPS = {
    "b12367": (1, 2, 3, 6, 7),
    "b410": (4, 10),
    "b5": (5,),
    "b8": (8,),
    "b9": (9,),
}

# Default start date of a history, and the search range used when the start date is unknown.
START_DATE = date(2013, 1, 1)
FIRST_CANDIDATE = date(2008, 1, 1)
LAST_CANDIDATE = date(2014, 2, 7)

# Offline validation holds out the history from this date on.
VALIDATION_START = date(2016, 1, 1)

# Statistical features of the history are computed from the days before this date.
STATISTICS_CUTOFF = date(2015, 1, 1)

# The horizon ends in this year and month, so sales volumes are extended to it.
LAST_HORIZON_MONTH = (2017, 11)

# Online number plate selection launched on this date, causing a level shift for these brands.
LEVEL_SHIFT_DATE = date(2013, 5, 22)
SHIFTED_BRANDS = (8, 9)

# Fallback count that replaces a negative forecast in the output.
NEGATIVE_REPLACEMENT = 12

# Special day labels: lunar calendar festivals and non-recurring events.
NEW_YEAR = "moon new year"
LUNAR_FESTIVALS = (NEW_YEAR, "lamp night", "river festival", "harvest moon")
ONE_OFF = "one-off"

# Default model features, in feature vector order.
FEATURES = (
    "brand",
    "dow_diff",
    "year",
    "month",
    "day",
    "dow",
    "doy",
    "is_sa",
    "is_su",
    "is_holiday",
    "is_wda",
    "is_b12367",
    "is_b410",
    "is_b5",
    "is_b8",
    "is_b9",
    "is_jan",
    "is_feb",
    "sale_quantity",
)

# The subset of features derived only from the date and the work calendar.
CALENDAR_FEATURES = (
    "year",
    "month",
    "day",
    "dow",
    "doy",
    "is_sa",
    "is_su",
    "is_holiday",
    "is_wda",
    "is_jan",
    "is_feb",
)

# Random seed for all models, and the full hyperparameter grid (1,080 combinations).
SEED = 2018
WIDE_GRID = {
    "max_depth": (3, 4, 5),
    "trees": (20, 40, 50, 60, 80, 100, 200, 400),
    "learning_rate": (0.01, 0.02, 0.05, 0.1, 0.2),
    "row_share": (0.65, 0.7, 0.8),
    "feature_share": (0.65, 0.7, 0.8),
}
