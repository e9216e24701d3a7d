"""Sliding window definitions for counting unique visitors."""

from dataclasses import dataclass, replace

MINUTE = 60
HOUR = 3600
DAY = 86400


@dataclass(frozen=True)
class Scope:
    """Sliding windows ``[end - length_s, end)`` that end on every epoch multiple of ``slide_s``.

    A scope that is not ``exact`` is estimated with sketches, whose size does not depend on the
    number of visitors.
    """

    name: str
    length_s: int
    slide_s: int
    exact: bool = True

    def __post_init__(self) -> None:
        if not all(isinstance(s, int) and s > 0 for s in (self.length_s, self.slide_s)):
            raise ValueError(
                f"{self.name!r}: length and slide must be positive whole seconds"
            )

    def exactly(self) -> "Scope":
        """Return a copy of this scope that uses exact counts."""
        return replace(self, exact=True)

    def last_end(self, epoch_s: int) -> int:
        """Return the end of the latest complete window as of ``epoch_s``."""
        return epoch_s - epoch_s % self.slide_s


# The scopes of the result table: label, window length and refresh interval.
LAST_5_SECONDS = Scope("last 5 seconds", 5, 1)
LAST_1_MINUTE = Scope("last 1 minute", MINUTE, 5)
LAST_5_MINUTES = Scope("last 5 minutes", 5 * MINUTE, MINUTE)
LAST_30_MINUTES = Scope("last 30 minutes", 30 * MINUTE, MINUTE)
LAST_1_HOUR = Scope("last 1 hour", HOUR, 5 * MINUTE, exact=False)
LAST_1_DAY = Scope("last 1 day", DAY, HOUR, exact=False)

SCOPES = (
    LAST_5_SECONDS,
    LAST_1_MINUTE,
    LAST_5_MINUTES,
    LAST_30_MINUTES,
    LAST_1_HOUR,
    LAST_1_DAY,
)
EXACT_SCOPES = tuple(scope for scope in SCOPES if scope.exact)
ESTIMATED_SCOPES = tuple(scope for scope in SCOPES if not scope.exact)
