"""The catalogue of the 61 per-player match metrics.

Each metric is delivered by the statistics provider as a flat field or as a
leaf of the ``clearances`` or ``extendedStats`` struct. Team roll-ups either
sum a metric over the players of a side or average it (rates and
percentages). The catalogue is data: every operator that touches metrics
takes it from here, so adding a metric is a one-line change.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    leaf: str          # field name as delivered, e.g. "centreClearances"
    parent: str | None  # enclosing struct, or None for a top-level field
    kind: str          # "long" or "double" as delivered
    totals_name: str   # snake_case name of the team total
    averaged: bool     # True when the team total is the mean over players

    @property
    def path(self) -> str:
        return f"{self.parent}.{self.leaf}" if self.parent else self.leaf

    @property
    def snake(self) -> str:
        """The leaf name in snake_case (``kickinsPlayon`` -> ``kickins_playon``)."""
        return camel_to_snake(self.leaf)

    def column(self) -> Column:
        """The delivered value; null when the enclosing struct is null."""
        if self.parent:
            return F.col(self.parent).getField(self.leaf)
        return F.col(self.leaf)


def camel_to_snake(name: str) -> str:
    """Underscores before capitals, and before numbers that follow a word (``inside50s`` -> ``inside_50s``)."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[a-z]{2})(?=[0-9])", "_", name).lower()


# The 61 metrics in delivery order: (leaf, parent struct, delivered type,
# team-total name, averaged over players rather than summed).
_CATALOGUE = [
    ("timeOnGroundPercentage", None, "double", "avg_time_on_ground", True),
    ("goals", None, "long", "goals", False),
    ("behinds", None, "long", "behinds", False),
    ("kicks", None, "long", "kicks", False),
    ("handballs", None, "long", "handballs", False),
    ("disposals", None, "long", "disposals", False),
    ("marks", None, "long", "marks", False),
    ("bounces", None, "long", "bounces", False),
    ("tackles", None, "long", "tackles", False),
    ("contestedPossessions", None, "long", "contested_possessions", False),
    ("uncontestedPossessions", None, "long", "uncontested_possessions", False),
    ("totalPossessions", None, "long", "total_possessions", False),
    ("inside50s", None, "long", "inside_50s", False),
    ("marksInside50", None, "long", "marks_inside_50", False),
    ("contestedMarks", None, "long", "contested_marks", False),
    ("hitouts", None, "long", "hitouts", False),
    ("onePercenters", None, "long", "one_percenters", False),
    ("disposalEfficiency", None, "double", "disposal_efficiency", True),
    ("clangers", None, "long", "clangers", False),
    ("freesFor", None, "long", "frees_for", False),
    ("freesAgainst", None, "long", "frees_against", False),
    ("dreamTeamPoints", None, "long", "dream_team_points", False),
    ("rebound50s", None, "long", "rebound_50s", False),
    ("goalAssists", None, "long", "goal_assists", False),
    ("goalAccuracy", None, "double", "goal_accuracy", True),
    ("ratingPoints", None, "double", "rating_points", False),
    ("turnovers", None, "long", "turnovers", False),
    ("intercepts", None, "long", "intercepts", False),
    ("tacklesInside50", None, "long", "tackles_inside_50", False),
    ("shotsAtGoal", None, "long", "shots_at_goal", False),
    ("scoreInvolvements", None, "long", "score_involvements", False),
    ("metresGained", None, "double", "metres_gained", False),
    ("centreClearances", "clearances", "long", "centre_clearances", False),
    ("stoppageClearances", "clearances", "long", "stoppage_clearances", False),
    ("totalClearances", "clearances", "long", "total_clearances", False),
    ("effectiveKicks", "extendedStats", "long", "effective_kicks", False),
    ("kickEfficiency", "extendedStats", "double", "kick_efficiency", True),
    ("kickToHandballRatio", "extendedStats", "double", "kick_to_handball_ratio", True),
    ("effectiveDisposals", "extendedStats", "long", "effective_disposals", False),
    ("marksOnLead", "extendedStats", "long", "marks_on_lead", False),
    ("interceptMarks", "extendedStats", "long", "intercept_marks", False),
    ("contestedPossessionRate", "extendedStats", "double", "contested_possession_rate", True),
    ("hitoutsToAdvantage", "extendedStats", "long", "hitouts_to_advantage", False),
    ("hitoutWinPercentage", "extendedStats", "double", "hitout_win_percentage", True),
    ("hitoutToAdvantageRate", "extendedStats", "double", "hitout_to_advantage_rate", True),
    ("groundBallGets", "extendedStats", "long", "ground_ball_gets", False),
    ("f50GroundBallGets", "extendedStats", "long", "f50_ground_ball_gets", False),
    ("scoreLaunches", "extendedStats", "long", "score_launches", False),
    ("pressureActs", "extendedStats", "long", "pressure_acts", False),
    ("defHalfPressureActs", "extendedStats", "long", "def_half_pressure_acts", False),
    ("spoils", "extendedStats", "long", "spoils", False),
    ("ruckContests", "extendedStats", "long", "ruck_contests", False),
    ("contestDefOneOnOnes", "extendedStats", "long", "contest_def_one_on_ones", False),
    ("contestDefLosses", "extendedStats", "long", "contest_def_losses", False),
    ("contestDefLossPercentage", "extendedStats", "double", "contest_def_loss_percentage", True),
    ("contestOffOneOnOnes", "extendedStats", "long", "contest_off_one_on_ones", False),
    ("contestOffWins", "extendedStats", "long", "contest_off_wins", False),
    ("contestOffWinsPercentage", "extendedStats", "double", "contest_off_wins_percentage", True),
    ("centreBounceAttendances", "extendedStats", "long", "centre_bounce_attendances", False),
    ("kickins", "extendedStats", "long", "kickins", False),
    ("kickinsPlayon", "extendedStats", "long", "kickins_playon", False),
]

METRICS: tuple[Metric, ...] = tuple(Metric(*row) for row in _CATALOGUE)
METRIC_LEAVES: tuple[str, ...] = tuple(m.leaf for m in METRICS)
BY_LEAF: dict[str, Metric] = {m.leaf: m for m in METRICS}

# The "basic" box-score profile: mean time on ground and five summed counts.
BASIC_LEAVES: tuple[str, ...] = (
    "timeOnGroundPercentage", "goals", "behinds", "kicks", "handballs", "disposals",
)

# The "mixed" per-player profile sums these four and averages the rest.
MIXED_SUMMED: frozenset[str] = frozenset({"goals", "behinds", "kicks", "handballs"})

assert len(METRICS) == 61 and len(set(METRIC_LEAVES)) == 61
assert sum(m.averaged for m in METRICS) == 10
