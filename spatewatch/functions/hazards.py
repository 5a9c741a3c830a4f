"""Flood and cyclone hazard definitions, risk classification and message formatting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.defaults import ALERT_THRESHOLD
from spatewatch.functions import as_column
from spatewatch.functions.numbers import finite_or_null


@dataclass(frozen=True)
class Hazard:
    """A hazard's prediction column names, message templates and chart colour."""

    name: str
    probability: str
    label: str
    colour: str
    alert: str
    today: str
    this_week: str
    clear: str


# Message templates for subscribers and the dashboard. Alert templates take the date and the
# probability; outlook templates take the probability.
FLOOD = Hazard(
    name="flood",
    probability="flood_prob",
    label="flooded",
    colour="blue",
    alert="⚠️ Flood Risk High on %s — Probability: %s",
    today="🚨 **Flood risk TODAY: %s**",
    this_week="⚠️ Flood risk THIS WEEK: %s.",
    clear="🟢 No significant flood risk this week.",
)
CYCLONE = Hazard(
    name="cyclone",
    probability="cyclone_prob",
    label="cyclone_flag",
    colour="green",
    alert="🌀 Cyclone Risk High on %s — Probability: %s",
    today="🌀 **Cyclone risk TODAY: %s**",
    this_week="⚠️ Cyclone risk THIS WEEK: %s.",
    clear="🟢 No significant cyclone risk this week.",
)
HAZARDS = (FLOOD, CYCLONE)
HIGH_RISK_COLOUR = "red"


def explode_hazards(columns_fn: Callable[[Hazard], Sequence[Column]]) -> Column:
    """Explode into one row per hazard, with a ``hazard`` name column followed by ``columns_fn``'s."""
    structs = [
        F.struct(F.lit(hazard.name).alias("hazard"), *columns_fn(hazard))
        for hazard in HAZARDS
    ]
    return F.inline(F.array(*structs))


def select_by_hazard(value_fn: Callable[[Hazard], Column]) -> Column:
    """Select the ``value_fn`` expression that matches the row's ``hazard`` column."""
    return F.coalesce(
        *[
            F.when(F.col("hazard") == hazard.name, value_fn(hazard))
            for hazard in HAZARDS
        ]
    )


def is_high(probability: Column | str, cut: float = ALERT_THRESHOLD) -> Column:
    """Return whether a probability is finite and strictly above the threshold; never null."""
    return F.coalesce(finite_or_null(probability) > cut, F.lit(False))


def two_decimals(probability: Column | str) -> Column:
    """Format to two decimals, rounding the exact binary value half to even (0.725 -> 0.72)."""
    return F.format_number(probability, 2)


def alert_message(date_col: Column | str, probability: Column | str) -> Column:
    """Format the alert message for the row's hazard."""
    date_col, formatted_prob = as_column(date_col).cast("string"), two_decimals(
        probability
    )
    return select_by_hazard(
        lambda hazard: F.format_string(hazard.alert, date_col, formatted_prob)
    )


def outlook_status(
    today_prob: Column | str, week_max_prob: Column | str, cut: float = ALERT_THRESHOLD
) -> Column:
    """Return 'today', 'this_week' or 'clear' based on today's probability and the weekly maximum."""
    return (
        F.when(is_high(today_prob, cut), "today")
        .when(is_high(week_max_prob, cut), "this_week")
        .otherwise("clear")
    )


def outlook_message(status: Column | str, probability: Column | str) -> Column:
    """Format the outlook message for the row's hazard."""
    status, formatted_prob = as_column(status), two_decimals(probability)
    return select_by_hazard(
        lambda hazard: F.when(
            status == "today", F.format_string(hazard.today, formatted_prob)
        )
        .when(status == "this_week", F.format_string(hazard.this_week, formatted_prob))
        .otherwise(hazard.clear)
    )
