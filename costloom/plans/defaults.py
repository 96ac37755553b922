"""Default dates and reporting periods for the built-in queries."""

from datetime import UTC, date, datetime

from costloom.config import Period

REPORT_DAY = date(2024, 5, 15)

COMMITMENT_PERIOD = Period(date(2023, 1, 1), REPORT_DAY)
FORECAST_HISTORY = Period(date(2024, 1, 1), REPORT_DAY)
VARIANCE_PERIOD = Period(date(2024, 3, 16), REPORT_DAY)
RUN_COST_PERIOD = Period(date(2024, 4, 1), REPORT_DAY)
TIMELINE_PERIOD = Period(date(2024, 4, 15), REPORT_DAY)
FAILURE_PERIOD = Period(date(2024, 4, 17), REPORT_DAY)
RETRY_PERIOD = Period(date(2024, 5, 6), REPORT_DAY)

CHARGEBACK_PERIOD = Period(date(2024, 4, 1), date(2024, 5, 1))
DAILY_CHARGEBACK_PERIOD = Period(date(2024, 4, 1), date(2024, 5, 6))

# Cutoff timestamps that separate consecutive API fetches.
FETCH_CUTOFFS = (datetime(2024, 5, 24, tzinfo=UTC),)
