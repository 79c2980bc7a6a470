"""Shared defaults of the table jobs."""

from __future__ import annotations

import datetime as dt

# Reference time of reports, lookups and registrations when the caller gives none: the day
# after the data's span, so every stored value lies in the past.
DEFAULT_NOW = dt.datetime(2024, 4, 1)
# Run time of a materialization or sync of DEFAULT_DAY when the caller gives none.
DEFAULT_RUN_TIME = dt.datetime(2024, 2, 2, 6, 0, 0)
DEFAULT_DAY = dt.date(2024, 2, 1)
DEFAULT_CUTOFF = dt.datetime(2024, 2, 15)

# The features the churn training and point-in-time jobs attach.
TRAINING_FEATURES = ["tenure_months", "monthly_charges", "has_fiber_optic"]
