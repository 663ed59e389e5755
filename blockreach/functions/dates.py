"""SQL date expressions that are independent of the session time zone."""

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_SUFFIX_DATE_PATTERN = r"\A([0-9]{2})([a-z]{3})((?!0000)[0-9]{4})\z"


def parse_suffix_date(suffix: str) -> str:
    """Parse a provider list suffix such as ``06feb2025`` into a date, or null if the date is invalid."""
    day, month, year = (
        f"regexp_extract({suffix}, r'{_SUFFIX_DATE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return f"try_cast(concat_ws('-', {year}, find_in_set({month}, '{_MONTHS}'), {day}) AS date)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
