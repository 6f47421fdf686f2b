"""Column expressions for seasons, date parts and date ranges. Columns are passed by name.

A *season* runs from October to February. *Study seasons* are those that start within the study
period; the standard reports include only these, because no event log is available for earlier seasons.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.study import SEASON_FIRST_MONTH, SEASON_LAST_MONTH, Season, Study

# Labels for days before, on and after an event: WINDOW_PERIODS for the window view, PERIODS for tables and charts.
WINDOW_PERIODS = ("before", "event_day", "after")
PERIODS = ("Pre", "Event", "Post")


def season_year(date_col: str) -> Column:
    """Return the start year of the date's season, or null for off-season dates."""
    return F.expr(_season_year_sql(date_col))


def format_season(year_col: str) -> Column:
    """Format a season's start year as a label such as `2022-23`."""
    return F.expr(_format_season_sql(year_col))


def season_label(date_col: str) -> Column:
    """Return the date's season label, or null for off-season dates."""
    return F.expr(_format_season_sql(_season_year_sql(date_col)))


def parse_season_year(label_col: str) -> Column:
    """Parse the start year from a season label, returning null if the label is malformed."""
    year_sql = f"try_cast(left({label_col}, 4) AS int)"
    return F.expr(f"if({label_col} = {_format_season_sql(year_sql)}, {year_sql}, NULL)")


def season_first_day(year_col: str) -> Column:
    return F.expr(f"make_date({year_col}, {SEASON_FIRST_MONTH}, 1)")


def season_last_day(year_col: str) -> Column:
    return F.expr(f"last_day(make_date({year_col} + 1, {SEASON_LAST_MONTH}, 1))")


def in_study(date_col: str, study: Study) -> Column:
    return F.expr(_date_between_sql(date_col, study.first_day, study.last_day))


def in_ranges(date_col: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Check whether the date is in any of the inclusive ranges. Supports Parquet predicate pushdown."""
    return F.expr(
        " OR ".join(_date_between_sql(date_col, start, end) for start, end in ranges)
        or "false"
    )


def in_seasons(date_col: str, labels: Iterable[str]) -> Column:
    """Check whether the date is in any of the given seasons. Malformed labels are ignored."""
    seasons = filter(None, map(Season.from_label, labels))
    return in_ranges(
        date_col, ((season.first_day, season.last_day) for season in seasons)
    )


def in_study_season(date_col: str, study: Study) -> Column:
    return in_seasons(date_col, (season.label for season in study.seasons))


def study_season(date_col: str, study: Study) -> Column:
    """Return the date's season label, or null for dates outside the study seasons."""
    label_sql = "string(NULL)"
    for season in study.seasons:
        label_sql = f"if({_date_between_sql(date_col, season.first_day, season.last_day)}, '{season.label}', {label_sql})"
    return F.expr(label_sql)


def study_days(study: Study) -> Column:
    """Return an array of all dates in the study period."""
    return F.expr(f"sequence(DATE '{study.first_day}', DATE '{study.last_day}')")


def month_start(date_col: str) -> Column:
    """Truncate the date to the first of the month, a cheaper grouping key than a formatted label."""
    return F.trunc(date_col, "month")


def year_month(date_col: str) -> Column:
    """Format the date as `yyyy-MM`."""
    return F.expr(f"substring_index(string({date_col}), '-', 2)")


def day_of_week(date_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def period_label(offset_col: str, labels: Sequence[str] = PERIODS) -> Column:
    """Map a negative, zero or positive day offset from an event to its period label."""
    pre_label, event_label, post_label = labels
    return F.expr(
        f"if({offset_col} < 0, '{pre_label}', if({offset_col} = 0, '{event_label}', '{post_label}'))"
    )


def _season_year_sql(date_col: str) -> str:
    return f"""CASE WHEN month({date_col}) >= {SEASON_FIRST_MONTH} THEN year({date_col})
                    WHEN month({date_col}) <= {SEASON_LAST_MONTH} THEN year({date_col}) - 1 END"""


def _format_season_sql(year_sql: str) -> str:
    return f"concat({year_sql}, '-', substr(string({year_sql} + 1), -2))"


def _date_between_sql(date_col: str, start: date, end: date) -> str:
    return f"({date_col} >= DATE '{start}' AND {date_col} <= DATE '{end}')"
