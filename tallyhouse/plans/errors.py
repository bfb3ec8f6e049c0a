"""Load errors and the error numbers recorded in the step error log."""

from enum import IntEnum


class ErrorNumber(IntEnum):
    FILE_MISSING = 7101
    LINE_MALFORMED = 7102
    VALUE_UNREADABLE = 7201
    VALUE_REQUIRED = 7301
    KEY_REPEATED = 7302
    # Any error not caused by the data, such as unavailable storage.
    FAULT = 7900
    # A critical quality check failed in silver.
    CUSTOMERS_BLOCKED = 50001
    ORDERS_BLOCKED = 50002
    PRODUCTS_BLOCKED = 50003


BLOCKED_ERROR_NUMBERS = {
    "customers": ErrorNumber.CUSTOMERS_BLOCKED,
    "orders": ErrorNumber.ORDERS_BLOCKED,
    "products": ErrorNumber.PRODUCTS_BLOCKED,
}


class LoadRefused(Exception):
    """Raised when data fails validation. The table is left unchanged and the job continues."""

    def __init__(self, number: ErrorNumber, message: str):
        super().__init__(message)
        self.number = number
