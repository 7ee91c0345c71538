"""Default dates for job parameters.

They correspond to one month-end close: the database snapshot of 10 April 2021, with books starting in January 2020.
The CLI overrides ``AS_OF`` with today's date.
"""

from datetime import date, datetime

from closebook.functions.pricing import PromoWindow

AS_OF = date(2021, 4, 10)
BOOKS_START_DATE = date(2020, 1, 1)
SHOP_PROMO = PromoWindow.between("2020-01-15", "2021-02-01")

# Timestamp of the source orders snapshot, and the point in time to reconstruct from the change log.
SNAPSHOT_AT = datetime(2021, 4, 10)
LOOKBACK_AT = datetime(2021, 4, 20, 16)

# Train/validation split: models are trained on orders before this date and validated on the rest.
CHECK_START_DATE = date(2021, 1, 1)
