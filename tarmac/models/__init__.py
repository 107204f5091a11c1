"""Models trained on the star schema and evaluated on a time-based holdout."""

from datetime import date

# Models are trained on bookings up to and including this date, and tested on the following week.
TRAINING_END = date(2025, 9, 23)
