"""Study period configuration and alert season definitions."""

import json
import re
from dataclasses import asdict, dataclass
from datetime import date, timedelta

# An alert season runs from 1 October to the end of February.
SEASON_FIRST_MONTH = 10
SEASON_LAST_MONTH = 2


@dataclass(frozen=True)
class Season:
    """The alert season that starts in `year`."""

    year: int

    @classmethod
    def from_label(cls, label: str) -> "Season | None":
        """Parse a season label such as `2022-23`, returning None if it is invalid."""
        season = cls(int(label[:4])) if re.match(r"[1-8]\d{3}-", label) else None
        return season if season and season.label == label else None

    @property
    def label(self) -> str:
        return f"{self.year}-{(self.year + 1) % 100:02d}"

    @property
    def first_day(self) -> date:
        return date(self.year, SEASON_FIRST_MONTH, 1)

    @property
    def last_day(self) -> date:
        return date(self.year + 1, SEASON_LAST_MONTH + 1, 1) - timedelta(days=1)


@dataclass(frozen=True)
class Study:
    """The date range that every station should cover and the expected column count of its raw files."""

    first_day: date = date(2022, 1, 1)
    last_day: date = date(2023, 12, 31)
    raw_column_count: int = 25

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the study ends on {self.last_day}, before {self.first_day}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Study":
        """Parse a JSON configuration such as `{"first_day": "2024-01-01", "last_day": "2025-12-31"}`."""
        config = json.loads(text)
        for name in config.keys() & {"first_day", "last_day"}:
            config[name] = date.fromisoformat(config[name])
        return cls(**config)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @property
    def years(self) -> list[int]:
        return list(range(self.first_day.year, self.last_day.year + 1))

    @property
    def seasons(self) -> list[Season]:
        """The seasons that start within the study period and therefore have a complete log."""
        seasons = map(Season, self.years)
        return [
            season
            for season in seasons
            if self.first_day <= season.first_day <= self.last_day
        ]

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def n_off_season_days(self) -> int:
        days = (
            self.first_day + timedelta(days=offset) for offset in range(self.n_days)
        )
        return sum(SEASON_LAST_MONTH < day.month < SEASON_FIRST_MONTH for day in days)


DEFAULT_STUDY = Study()
