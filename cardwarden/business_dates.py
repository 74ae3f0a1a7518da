"""Default dates for the sample datasets, used when a job is called with only a data directory.

They are not used anywhere else. Pipeline runs and the report default to today, and the CLI always
passes jobs either today's date or the one the user supplied.
"""

from datetime import date

# The day after the last date covered by the dataset's warehouse tables.
REPORT_DATE = date(2024, 1, 30)

# The day after the last date covered by the dataset's landed files.
RUN_DATE = date(2024, 2, 3)

# The first day of the last stored week, which models and backtests use as the holdout period.
HOLDOUT_START = date(2024, 1, 23)

# A business date in the middle of the landed files, with other dates before and after it.
INTERIM_FILE_DATE = date(2024, 1, 31)
