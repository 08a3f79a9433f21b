"""Parse look-back intervals and compute cutoffs for time-bounded reports."""

import calendar
import re
from datetime import UTC, datetime, timedelta

from radiolog.functions.times import to_utc

LookBack = str | timedelta

_SECONDS_PER_UNIT = {
    **dict.fromkeys(("s", "sec", "secs", "second", "seconds"), 1),
    **dict.fromkeys(("m", "min", "mins", "minute", "minutes"), 60),
    **dict.fromkeys(("h", "hr", "hrs", "hour", "hours"), 3_600),
    **dict.fromkeys(("d", "day", "days"), 86_400),
    **dict.fromkeys(("w", "week", "weeks"), 604_800),
}
_MONTHS_PER_UNIT = {
    **dict.fromkeys(("mon", "mons", "month", "months"), 1),
    **dict.fromkeys(("y", "yr", "yrs", "year", "years"), 12),
}
_TERM = re.compile(r"([0-9]+(?:\.[0-9]+)?)\s*([a-z]+)")
_CLOCK = re.compile(r"([0-9]+):([0-5][0-9])(?::([0-5][0-9]))?")
_ISO_DURATION = re.compile(r"\Ap((?:[0-9.]+[ymwd])*)(?:t((?:[0-9.]+[hms])+))?\Z")


def cutoff(since: LookBack, as_of: datetime | None = None) -> datetime:
    """Return `as_of` minus `since` in UTC. `as_of` defaults to now.

    `since` is a timedelta or a string such as "2 day", "1.5h", "1 month 2 days", "01:30" or "P2D".
    Invalid input raises ValueError so that a typo is not mistaken for a lack of network activity.
    """
    try:
        months, duration = (
            (0, since) if isinstance(since, timedelta) else _parse_look_back(since)
        )
        if duration < timedelta(0):
            raise ValueError("it is negative")
        return _subtract_months(to_utc(as_of or datetime.now(UTC)), months) - duration
    except (ValueError, OverflowError) as error:
        raise ValueError(f"invalid look-back {since!r}: {error}") from None


def _parse_look_back(since: str) -> tuple[int, timedelta]:
    text = _ISO_DURATION.sub(
        lambda match: match[1].replace("m", "mon") + (match[2] or ""),
        str(since).lower(),
    )
    text = _CLOCK.sub(r"\1h \2m 0\3s", text)
    terms = _TERM.findall(text)
    if not terms or _TERM.sub("", text).strip():
        raise ValueError("expected amounts with units, such as '2 days'")
    months, seconds = 0, 0.0
    for amount, unit in terms:
        if unit in _SECONDS_PER_UNIT:
            seconds += float(amount) * _SECONDS_PER_UNIT[unit]
        elif unit in _MONTHS_PER_UNIT and amount.isdigit():
            months += int(amount) * _MONTHS_PER_UNIT[unit]
        else:
            raise ValueError(f"cannot go back {amount} {unit}")
    return months, timedelta(seconds=seconds)


def _subtract_months(dt: datetime, months: int) -> datetime:
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    _, last_day = calendar.monthrange(year, month_index + 1)
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))
