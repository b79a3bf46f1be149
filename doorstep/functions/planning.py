"""The carrier's planning formulas for duration, cost, failure risk and the delivery window."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import hour, sin, weekday

from doorstep.functions.numbers import clip_lower
from doorstep.functions.times import at_hour


@dataclass(frozen=True)
class PlanningRules:
    """Planning formula parameters, defaulting to the standard tariff and delivery window."""

    speed_kmh: float = 28.0
    weekday_swing: float = 0.15
    min_duration_min: float = 4.0
    base_cost: float = 45.0
    cost_per_km: float = 3.2
    cost_per_kg: float = 1.8
    min_cost: float = 15.0
    base_risk: float = 0.06
    risk_per_congestion: float = 0.05
    window_opening_hour: int = 9
    window_hours: int = 2

    def weekday_factor(self, time: Column) -> Column:
        """Return the traffic multiplier, treating the weekday number (Monday = 0) as radians."""
        return 1 + self.weekday_swing * sin(weekday(time))

    def travel_min(self, distance_km: Column, congestion: Column) -> Column:
        """Return the travel time in minutes."""
        return distance_km / self.speed_kmh * 60 * congestion

    def duration_min(self, distance_km: Column, congestion: Column) -> Column:
        """Return the minutes from dispatch to delivery, at least ``min_duration_min``."""
        return clip_lower(
            self.travel_min(distance_km, congestion), self.min_duration_min
        )

    def cost(self, distance_km: Column, weight_kg: Column) -> Column:
        """Return the cost of one delivery, at least ``min_cost``."""
        charge = (
            self.base_cost
            + self.cost_per_km * distance_km
            + self.cost_per_kg * weight_kg
        )
        return clip_lower(charge, self.min_cost)

    def failure_risk(self, congestion: Column) -> Column:
        """Return the probability that the first delivery attempt fails."""
        return self.base_risk + self.risk_per_congestion * (congestion - 1)

    def window_start(self, dispatch_time: Column) -> Column:
        """Return the start of the promised window: a fixed hour on the dispatch date."""
        return at_hour(dispatch_time, self.window_opening_hour)

    def window_end(self, dispatch_time: Column) -> Column:
        """Return the end of the promised window, offset from the start of the dispatch hour."""
        return at_hour(dispatch_time, hour(dispatch_time) + self.window_hours)


DEFAULT_RULES = PlanningRules()
