"""DuckDB SQL equivalents of the routing queries, computing route costs by summing leg costs."""

_STOPS = """(
    SELECT *, dispatch_time::DATE AS route_date, round_even(distance_km * 10, 0)::BIGINT * 10 AS d,
           row_number() OVER (PARTITION BY van_id, route_date ORDER BY row_seq)::INT AS node
    FROM deliveries
    WHERE van_id IS NOT NULL AND dispatch_time IS NOT NULL AND distance_km IS NOT NULL)"""


def _legs_sql(stops: str, order_by: str) -> str:
    """Build a subquery for each van-day's round-trip legs, with ``stops`` in the given order."""
    return f"""(
        SELECT *, row_number() OVER tour::INT AS leg_no,
               coalesce(abs(d - lag(d) OVER tour), abs(d) + d) AS leg_cost
        FROM (SELECT * FROM {stops}
              UNION ALL BY NAME SELECT DISTINCT van_id, route_date, 0 AS d, 0 AS node FROM {stops})
        WINDOW tour AS (PARTITION BY van_id, route_date ORDER BY node = 0, {order_by}, row_seq))"""


def _routes_sql(stops: str) -> str:
    return f"""(
        SELECT van_id, route_date, count(*) - 1 AS n_stops,
               list_prepend(0, list(node ORDER BY leg_no)) AS route,
               sum(leg_cost)::BIGINT AS total_cost
        FROM {_legs_sql(stops, "d")} GROUP BY van_id, route_date)"""


VAN_DAY_STOP_COUNTS = f"""
    SELECT van_id, route_date, count(*) AS n_stops,
           row_number() OVER (ORDER BY count(*) DESC, van_id, route_date) = 1 AS is_busiest
    FROM {_STOPS} GROUP BY van_id, route_date"""

BUSIEST_VAN_DAY_ROUTE = f"""
    WITH busiest AS (SELECT * FROM ({VAN_DAY_STOP_COUNTS}) WHERE is_busiest),
    trip AS (SELECT * FROM {_STOPS} SEMI JOIN busiest USING (van_id, route_date) WHERE node <= 8)
    SELECT van_id, route_date, busiest.n_stops, route, total_cost
    FROM busiest JOIN {_routes_sql("trip")} USING (van_id, route_date)"""

FLEET_ROUTES = f"SELECT * FROM {_routes_sql(_STOPS)}"

FLEET_ROUTE_PARTS = f"""
    SELECT van_id, route_date, (leg_no - 1) // 100 + 1 AS part_no,
           list(node ORDER BY leg_no) AS nodes, min(d) AS first_reach, max(d) AS last_reach
    FROM {_legs_sql(_STOPS, "d")} WHERE node > 0 GROUP BY ALL"""

FLEET_ROUTE_LEGS = f"""
    SELECT van_id, route_date, leg_no, row_seq AS to_row_seq, delivery_id, leg_cost,
           sum(leg_cost) OVER (PARTITION BY van_id, route_date ORDER BY leg_no)::BIGINT
               AS running_cost
    FROM {_legs_sql(_STOPS, "d")}"""

ROUTE_ARC_COSTS = f"""
    WITH trips AS (
        SELECT van_id, route_date, (node - 1) // 8 + 1 AS trip_no, (node - 1) % 8 + 1 AS place, d
        FROM {_STOPS}),
    nodes AS (
        SELECT * FROM trips UNION ALL SELECT DISTINCT van_id, route_date, trip_no, 0, 0 FROM trips)
    SELECT van_id, route_date, trip_no, a.place AS from_node, b.place AS to_node,
           abs(a.d - b.d) + if(a.place = 0, b.d, 0) AS arc_cost
    FROM nodes a JOIN nodes b USING (van_id, route_date, trip_no) WHERE a.place != b.place"""

ROUTE_SAVINGS = f"""
    SELECT *, (dispatched_cost - best_cost) / nullif(dispatched_cost, 0) AS saving_share
    FROM (SELECT van_id, count(DISTINCT route_date) AS n_days, count(row_seq) AS n_stops,
                 sum(leg_cost)::BIGINT AS dispatched_cost
          FROM {_legs_sql(_STOPS, "dispatch_time")} GROUP BY van_id)
    JOIN (SELECT van_id, sum(leg_cost)::BIGINT AS best_cost
          FROM {_legs_sql(_STOPS, "d")} GROUP BY van_id) USING (van_id)"""
