"""Flight operations constants and SQL expressions shared by all jobs."""

from airledger.functions.sql import first_matching_label, text

ON_TIME_MINUTES = 15

# Maps cancellation codes to reason labels.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}

DELAYED = "departure_delay > 0"
CANCELLED = "cancelled = 1"

# KPIs treat flights with an unknown cancellation flag as flown; reports and models do not.
FLOWN = "cancelled IS DISTINCT FROM 1"
CONFIRMED_FLOWN = "cancelled = 0"

ON_TIME = f"{FLOWN} AND arrival_delay <= {ON_TIME_MINUTES}"


def flown_minutes(minutes: str) -> str:
    """Return ``minutes``, or 0 if it is null or the flight was cancelled."""
    return f"if({FLOWN}, coalesce({minutes}, 0D), 0D)"


def reason_label(code: str) -> str:
    """Return the label for a cancellation code, or null if the code is unknown."""
    return first_matching_label(
        {
            label: f"{code} = {text(known_code)}"
            for known_code, label in CANCELLATION_REASONS.items()
        }
    )


def valid_date(year: str, month: str, day: str) -> str:
    """Return the date, or null if it is invalid (e.g. 30 February)."""
    return f"date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0))"


def month_start(year: str, month: str) -> str:
    """Return the first day of the month, or null if the month is invalid."""
    return valid_date(year, month, "1")


def utc_date(timestamp: str) -> str:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
