"""Quartz cron expressions expanded into the value sets they allow.

A job schedule has six or seven fields: second, minute, hour, day of month,
month, day of week and an optional year.  ``expand_quartz`` turns one into
plain lists so Spark can match calendar days with array functions and
explode fire times of day; it runs once per job definition, never per run.
"""

from __future__ import annotations

# Month and weekday names Quartz accepts; weekdays count from Sunday = 1,
# which is also Spark's dayofweek numbering.
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
WEEKDAY_NAMES = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]

# Bounds of second, minute, hour and month, and of the year.
_FIELD_BOUNDS = [(0, 59), (0, 59), (0, 23), (1, 12)]
_YEARS = (1970, 2099)

DAY_RULES = ["days_of_month", "days_before_month_end", "nearest_weekday_to", "last_weekday",
             "days_of_week", "week_of_month", "last_week_of_month"]


def _value(token: str, names: list[str] | None, low: int) -> int:
    token = token.strip().upper()
    if names and token in names:
        return names.index(token) + low
    return int(token)


def _field(text: str, low: int, high: int, names: list[str] | None = None) -> list[int]:
    """Values of one field: ``*``, lists, ranges and ``/`` steps.  A range may
    run past the field's end, as in ``FRI-MON``."""
    values: set[int] = set()
    for part in text.split(","):
        step, stepped = 1, "/" in part
        if stepped:
            part, step_text = part.split("/", 1)
            step = int(step_text)
            if step <= 0:
                raise ValueError(f"bad step in {text!r}")
        if part in ("*", "?"):
            start, end = low, high
        elif "-" in part:
            a, b = part.split("-", 1)
            start, end = _value(a, names, low), _value(b, names, low)
        else:
            start = _value(part, names, low)
            end = high if stepped else start
        if min(start, end) < low or max(start, end) > high:
            raise ValueError(f"value out of range in {text!r}")
        size = high - low + 1
        last = end if start <= end else end + size
        values.update((value - low) % size + low for value in range(start, last + 1, step))
    return sorted(values)


def _day_of_month(text: str) -> dict:
    """A day-of-month field: plain days, ``L``, ``L-3``, ``15W`` or ``LW``."""
    text = text.upper()
    if text in ("*", "?"):
        return {}
    if text == "LW":
        return {"last_weekday": True}
    if text.endswith("W"):
        return {"nearest_weekday_to": _field(text[:-1], 1, 31)[0]}
    if text == "L" or text.startswith("L-"):
        before = int(text[2:] or 0) if text != "L" else 0
        if not 0 <= before <= 30:
            raise ValueError(f"value out of range in {text!r}")
        return {"days_before_month_end": before}
    return {"days_of_month": _field(text, 1, 31)}


def _day_of_week(text: str) -> dict:
    """A day-of-week field: plain weekdays, ``MON#2`` (the second Monday) or
    ``FRIL`` (the last Friday). A lone ``L`` is Saturday."""
    text = text.upper()
    if text in ("*", "?"):
        return {}
    if text == "L":
        return {"days_of_week": [7]}
    if "#" in text:
        day, week = text.split("#")
        return {"days_of_week": [_value(day, WEEKDAY_NAMES, 1)], "week_of_month": _field(week, 1, 5)[0]}
    if text.endswith("L"):
        return {"days_of_week": _field(text[:-1], 1, 7, WEEKDAY_NAMES), "last_week_of_month": True}
    return {"days_of_week": _field(text, 1, 7, WEEKDAY_NAMES)}


def expand_quartz(expr: str | None) -> dict | None:
    """The schedule's allowed values, or None when the expression is empty or
    not valid. One of the two day fields must be ``*`` or ``?``.

    ``times_of_day`` lists each allowed second of the day, ascending. A key is
    None where the expression does not restrict the day in that way:
    ``years``, ``days_of_month``, ``days_before_month_end`` (0 is the last
    day), ``nearest_weekday_to`` (a day of the month), ``last_weekday``,
    ``days_of_week``, ``week_of_month`` and ``last_week_of_month``.
    """
    fields = (expr or "").split()
    if len(fields) not in (6, 7):
        return None
    sec, minute, hour, dom, month, dow = fields[:6]
    try:
        seconds, minutes, hours = (_field(x, *b) for x, b in zip((sec, minute, hour), _FIELD_BOUNDS[:3], strict=True))
        months = _field(month, *_FIELD_BOUNDS[3], MONTH_NAMES)
        years = _field(fields[6], *_YEARS) if len(fields) == 7 and fields[6] not in ("*", "?") else None
        day_of_month, day_of_week = _day_of_month(dom), _day_of_week(dow)
    except ValueError:
        return None
    if day_of_month and day_of_week:
        return None
    return {
        **dict.fromkeys(DAY_RULES),
        "times_of_day": [h * 3600 + m * 60 + s for h in hours for m in minutes for s in seconds],
        "months": months,
        "years": years,
        **day_of_month,
        **day_of_week,
    }
