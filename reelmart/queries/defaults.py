"""Default windows and dates for the predefined queries."""

from datetime import date

from reelmart.windows import ReportWindow

TODAY = date(2024, 6, 15)

REPORT_YEAR = ReportWindow(date(2023, 1, 1), date(2024, 1, 1))
REPORT_QUARTER = ReportWindow(date(2024, 1, 1), date(2024, 4, 1))
REPORT_MONTH = ReportWindow.month("2023-03")
LOOKUP_WINDOW = ReportWindow(date(2023, 2, 15), date(2023, 5, 1))

# Train/test split: models are trained on ratings before this date and tested on the rest.
TRAINING_CUTOFF = date(2024, 1, 1)

# Accounts with no clean rating on or after this date are erased.
INACTIVE_SINCE = date(2022, 1, 1)
