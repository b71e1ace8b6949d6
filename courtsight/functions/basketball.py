"""Player and team metrics, defined as column expressions over the input tables.

Each formula returns null if any input is null or a divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from courtsight.functions.arithmetic import share

# Sentinel used in the players table for a date that is unknown or has not yet occurred.
PLACEHOLDER_DATE = "0000-00-00"
# Fraction of a possession used by one free-throw attempt.
FREE_THROW_WEIGHT = 0.44
# Number of teams per league that qualify for the playoffs.
PLAYOFF_PLACES = 8


def parse_year(col_name: str) -> Column:
    """Extract the year from a valid date in strict yyyy-MM-dd format; otherwise return null."""
    date_pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return expr(
        f"if({col_name} RLIKE r'{date_pattern}', year(try_cast({col_name} AS date)), NULL)"
    )


def flag_to_label(col_name: str) -> Column:
    """Map 'Y' to 1, 'N' to 0 and anything else to null."""
    return expr(f"CASE {col_name} WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END")


def to_flag(condition: Column) -> Column:
    """Convert a boolean condition to a 'Y'/'N' flag, preserving nulls."""
    return when(condition, "Y").when(~condition, "N")


def predicted_playoff_flag(rank_col: str) -> Column:
    """Derive the `predicted_playoff` flag from a team's league rank."""
    return to_flag(col(rank_col) <= PLAYOFF_PLACES).alias("predicted_playoff")


def efficiency() -> Column:
    """Compute per-game efficiency: positive box score stats minus missed shots and turnovers."""
    positive_stats = "points + rebounds + assists + steals + blocks"
    negative_stats = "(fgattempted - fgmade) + (ftattempted - ftmade) + turnovers"
    return expr(f"try_divide({positive_stats} - ({negative_stats}), gp)")


def defense_rating() -> Column:
    """Compute 100 - 100 * net stops per game. Stops lower the rating and points raise it."""
    stops = "drebounds + steals + blocks"
    return expr(f"100 - try_divide(100D * ({stops} - pf - turnovers - points), gp)")


def player_rates() -> dict[str, Column]:
    """Return expressions for field-goal percentage, free-throw percentage and points per game."""
    return {
        "fg_pct": expr("try_divide(100D * fgmade, fgattempted)"),
        "ft_pct": expr("try_divide(100D * ftmade, ftattempted)"),
        "ppg": expr("try_divide(points, gp)"),
    }


def rates_defined() -> Column:
    """Check that all `player_rates` are defined, in a form that allows Parquet filter pushdown."""
    return expr(
        "fgmade IS NOT NULL AND fgattempted IS NOT NULL AND fgattempted <> 0"
        " AND ftmade IS NOT NULL AND ftattempted IS NOT NULL AND ftattempted <> 0"
        " AND points IS NOT NULL AND gp IS NOT NULL AND gp <> 0"
    )


def coach_ratios() -> dict[str, Column]:
    """Return expressions for a coach's regular-season and playoff win ratios."""
    return {
        "wl_ratio": share("won", "lost"),
        "post_ratio": share("post_wins", "post_losses"),
    }


def team_ratios() -> dict[str, Column]:
    """Return expressions for a team's overall, home, away and conference win ratios."""
    return {
        "games_ratio": share("won", "lost"),
        "home_ratio": share("homew", "homel"),
        "away_ratio": share("awayw", "awayl"),
        "conf_ratio": share("confw", "confl"),
    }


def team_offense() -> Column:
    """Sum points per possession, accuracy, assists per turnover and offensive rebounds, per game."""
    scoring = f"try_divide(o_pts, {_possessions('o')})"
    passing = "try_divide(o_asts, o_to + 1)"
    return expr(f"try_divide({scoring} + {_accuracy('o')} + {passing} + o_oreb, gp)")


def team_defense() -> Column:
    """Sum opponents' shooting, defensive rebounds, steals and blocks, minus points, per game."""
    shooting = f"try_divide(d_fgm + d_3pm, {_possessions('d')}) + {_accuracy('d')}"
    return expr(f"try_divide({shooting} + d_dreb + d_stl + d_blk - d_pts, gp)")


def playoff_progress() -> Column:
    """Score playoff progress as rounds won plus 0.5 for a lost round; champions score 3."""
    return expr("""CASE WHEN firstround IS NULL THEN 0D
                WHEN firstround = 'L' THEN 0.5D
                WHEN semis = 'L' THEN 1.5D
                WHEN finals = 'L' THEN 2.5D
                ELSE 3D END""")


def _possessions(prefix: str) -> str:
    return f"{prefix}_fga + {FREE_THROW_WEIGHT}D * {prefix}_fta"


def _accuracy(prefix: str) -> str:
    return f"try_divide({prefix}_fgm + {prefix}_3pm, {prefix}_fga + {prefix}_3pa)"
