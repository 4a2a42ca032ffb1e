"""Threshold configuration for a fair-play study."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Thresholds for filtering games and flagging suspects.

    Attributes:
        slow_above: A game is slow if its base time in seconds exceeds this value.
        timed_base: Move times are compared only for games with this base time.
        beginner_up_to: Maximum average rating of the beginner band.
        intermediate_up_to: Maximum average rating of the intermediate band.
        active_above: A player is active if their slow game count exceeds this value.
        win_rate_percentile: Win rate percentile of the advanced band used to flag players.
        gain_above: Exclusive lower bound on a flagged player's rating gain per game.
        gain_below: Exclusive upper bound on a flagged player's rating gain per game.
        lookup_batch_size: Maximum number of names the account service accepts per request.
        significance_level: A difference is significant if its p-value is below this value.
    """

    slow_above: int = 300
    timed_base: int = 600
    beginner_up_to: int = 1100
    intermediate_up_to: int = 1900
    active_above: int = 10
    win_rate_percentile: int = 75
    gain_above: float = 6.0
    gain_below: float = 10.0
    lookup_batch_size: int = 300
    significance_level: float = 0.05

    def __post_init__(self) -> None:
        if self.beginner_up_to > self.intermediate_up_to:
            raise ValueError("beginner_up_to must not exceed intermediate_up_to")
        if not 0 < self.win_rate_percentile <= 100:
            raise ValueError("win_rate_percentile must be from 1 to 100")
        if self.lookup_batch_size < 1:
            raise ValueError("lookup_batch_size must be at least 1")
        if not 0 < self.significance_level < 1:
            raise ValueError("significance_level must lie between 0 and 1")


DEFAULT_LIMITS = Limits()
