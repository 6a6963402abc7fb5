"""Default run parameters of the table jobs.

Jobs never read the clock: the business date ``AS_OF`` and the audit time
``NOW`` are parameters, so a re-run gives the same result.
"""

import datetime as dt

AS_OF = dt.date(2026, 6, 1)
NOW = dt.datetime(2026, 6, 1, 0, 0, 0)
REF_YEAR = 2026
STOREFRONT_HOST = "grocer.example"
STOREFRONT_ZONE = "Asia/Kolkata"
PROJECT_CODE = "GEN-001"
LOCATION = "India"
