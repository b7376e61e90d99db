"""The default accounting period that jobs report on."""

from datetime import date, datetime

FISCAL_YEAR = 2024
YEAR_START = date(FISCAL_YEAR, 1, 1)
FIRST_HALF_LAST_MONTH = date(FISCAL_YEAR, 6, 1)
SECOND_HALF_START = datetime(FISCAL_YEAR, 7, 1)
LAST_QUARTER_START = datetime(FISCAL_YEAR, 10, 1)
BOOKS_CLOSED_AT = datetime(FISCAL_YEAR + 1, 2, 1)
BOOKS_CLOSED_ON = BOOKS_CLOSED_AT.date()
