"""Default job dates, chosen to match the standard tables, which cover the first half of 2024."""

from datetime import date

# The generate_date of published profiles.
RUN_DATE = "20240701"
# Incremental cutoff: a stored run contains the links that arrived before this UTC day; the rest are new.
LAST_RUN = date(2024, 6, 1)
# Snapshot dates for the membership history.
MONTH_STARTS = tuple(date(2024, month, 1) for month in range(2, 8))
# Reviews before this UTC day train the trust model; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2024, 5, 1)
