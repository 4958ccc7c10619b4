"""Default detector settings, and constants describing the road and the feed."""

from dataclasses import dataclass

# Speeding threshold, and the number of consecutive reports from one position that signal an accident.
SPEED_LIMIT_MPH = 90
ACCIDENT_RUN_LENGTH = 4

# Vehicles report every 30 seconds; an interval over 31 seconds counts as a reporting gap.
REPORT_INTERVAL_S = 30
MAX_GAP_S = 31

# Maximum plausible speed; anything faster indicates bad position data.
MAX_METRES_PER_S = 100

# Allowed lateness for reports in the streaming jobs.
ALLOWED_DELAY_S = 60

# Road geometry and units.
SEGMENT_COUNT = 100
SEGMENT_METRES = 1609
MPH_PER_METRE_PER_SECOND = 2.2369362920544


@dataclass(frozen=True)
class Section:
    """Settings for a section radar covering segments ``lo`` to ``hi`` of every highway.

    ``max_gap`` is the longest interval between reports, in seconds, within one visit; ``None`` means no limit.
    """

    lo: int = 52
    hi: int = 56
    limit_mph: float = 60.0
    max_gap: int | None = MAX_GAP_S

    def __post_init__(self) -> None:
        if self.lo >= self.hi:
            raise ValueError(
                f"a section needs lo below hi, got {self.lo} and {self.hi}"
            )


RADAR_SECTION = Section()


@dataclass(frozen=True)
class Rules:
    """Settings for the speeding, section speed and accident detectors."""

    speed_limit_mph: int = SPEED_LIMIT_MPH
    section: Section = RADAR_SECTION
    run_length: int = ACCIDENT_RUN_LENGTH

    def __post_init__(self) -> None:
        if self.run_length < 2:
            raise ValueError(
                f"a standstill takes at least two reports, got {self.run_length}"
            )


DEFAULT_RULES = Rules()
