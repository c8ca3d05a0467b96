"""Batch queries over the stored tables.

Each function takes ``(spark, base)``, where ``base`` is the folder holding
``position_reports``, ``highways``, ``wire_lines`` and ``position_changes``
as Parquet, and returns a lazy DataFrame with the query's documented
columns.  Reference SQL for many of them lives in ``sql/`` beside this
module and states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import alerts, collisions, forecast, history, kinematics, metrics, quality, reports, road, traffic_map, trips
from roadlens.sources import changes, wire
from roadlens.sources.tables import read_table


def _reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "position_reports")


def _highways(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "highways")


def _kinematics(spark: SparkSession, base: str) -> DataFrame:
    return kinematics.vehicle_kinematics(_reports(spark, base))


def _snapshot(spark: SparkSession, base: str) -> DataFrame:
    return road.tick_snapshot(_reports(spark, base))


# --- counts -----------------------------------------------------------------

def distinct_vehicles_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct plates that ever reported (case-sensitive text)."""
    return metrics.distinct_count(_reports(spark, base), "plate", "vehicles", exact=True)


def distinct_vehicles_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct plates, 5% target error, one pass."""
    return metrics.distinct_count(_reports(spark, base), "plate", "vehicles", exact=False)


def distinct_highways_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct highway names in the reports."""
    return metrics.distinct_count(_reports(spark, base), "highway", "highways", exact=True)


def distinct_highways_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct highway names, 5% target error."""
    return metrics.distinct_count(_reports(spark, base), "highway", "highways", exact=False)


def window_distinct_vehicles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct plates per highway and 30-second window, merged from 15-second pane sketches."""
    return metrics.window_distinct_vehicles(_reports(spark, base))


def hourly_distinct_vehicles_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct plates per highway and hour, plus a whole-period row merged from the hourly sketches."""
    return metrics.hourly_distinct_vehicles_rollup(_reports(spark, base))


def hourly_highway_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Reports, vehicles, exits and late reports per highway and hour, each document counted once."""
    return metrics.hourly_highway_traffic(_reports(spark, base))


def lane_usage_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each highway's reports in each lane, to see how traffic spreads across lanes."""
    return metrics.lane_usage_share(_reports(spark, base))


def busiest_plates(spark: SparkSession, base: str) -> DataFrame:
    """The twenty plates with the most stored reports, to spot stuck or cloned transmitters."""
    return metrics.busiest_plates(_reports(spark, base))


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline row: highways and vehicles seen up to the latest store time, and that time in UTC."""
    return metrics.dashboard_kpis(_reports(spark, base))


# --- sources ----------------------------------------------------------------

def decode_wire_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed position rows of the well-formed raw queue lines, one per delivery."""
    return wire.decode_lines(read_table(spark, base, "wire_lines"))


def rejected_wire_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every malformed queue line with the first check it fails, kept for inspection."""
    return wire.rejected_lines(read_table(spark, base, "wire_lines"))


def encode_wire_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stored reports written back as queue lines that decode to the same values."""
    return wire.encode_reports(_reports(spark, base))


def unwrap_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed documents of the change-feed events that carry one (inserts and replaces)."""
    return changes.unwrap_events(read_table(spark, base, "position_changes"))


def position_document_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every position document, replayed from the change feed."""
    return history.position_document_history(read_table(spark, base, "position_changes"))


def conform_positions(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents with their declared types and an event-time timestamp."""
    return reports.conform_positions(_reports(spark, base))


def dedupe_positions(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct report content, with its first id, first store time and number of copies."""
    return reports.dedupe_positions(_reports(spark, base))


def merge_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Store rows, decoded queue lines and change-feed documents in one labelled table, repeats kept."""
    return reports.merge_feeds({
        "store": _reports(spark, base),
        "wire": decode_wire_lines(spark, base),
        "changes": unwrap_change_events(spark, base),
    })


# --- trajectories, kinematics and alerts -------------------------------------

def window_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's time-sorted points per highway and 30-second sliding window."""
    return kinematics.window_trajectories(_reports(spark, base))


def vehicle_kinematics(spark: SparkSession, base: str) -> DataFrame:
    """Speed, previous speed, acceleration, speeding flag and projected position per vehicle window."""
    return _kinematics(spark, base)


def speeding_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle windows whose latest speed is over 3 cells per second."""
    return alerts.speeding_vehicles(_kinematics(spark, base))


def speeding_by_limit(spark: SparkSession, base: str) -> DataFrame:
    """Speeding judged against each highway's own limit (3 cells per second where none is set)."""
    return alerts.speeding_by_limit(_kinematics(spark, base), _highways(spark, base))


def window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per window: vehicle windows, and the speeding vehicles listed and counted."""
    return alerts.window_summary(_kinematics(spark, base))


def global_summary(spark: SparkSession, base: str) -> DataFrame:
    """One total over all windows: vehicle windows and the speeding list and count."""
    return alerts.global_summary(_kinematics(spark, base))


def _risk(spark: SparkSession, base: str, order_by: str = "dist") -> DataFrame:
    return alerts.collision_risk(_kinematics(spark, base), order_by=order_by)


def collision_risk(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles whose projected position reaches that of the next vehicle ahead in their lane."""
    return _risk(spark, base).drop("speed", "window_end")


def collision_risk_future_order(spark: SparkSession, base: str) -> DataFrame:
    """Collision risk with each lane ordered by projected position, which flags only ties."""
    return _risk(spark, base, "future_position").drop("speed", "window_end")


def risk_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per window: vehicle windows, speeders with their risk flag, and the risky vehicles."""
    return alerts.risk_summary(_risk(spark, base))


def dashboard_alert_rows(spark: SparkSession, base: str) -> DataFrame:
    """One display row per speeding or risky alert of every window."""
    return alerts.alert_rows(risk_summary_job(spark, base))


def trajectory_gaps_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Per highway and window, vehicles with a lost report between their last two points, and speeds with and without."""
    return alerts.trajectory_gaps(_kinematics(spark, base))


def tumbling_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles, speeders and top speed per highway in non-overlapping one-minute windows."""
    return kinematics.tumbling_window_summary(_reports(spark, base))


def top_speeders_per_highway(spark: SparkSession, base: str) -> DataFrame:
    """Per highway, the ten vehicles with the highest window speed, ranked."""
    return alerts.top_speeders(_kinematics(spark, base))


def time_to_collision(spark: SparkSession, base: str) -> DataFrame:
    """Seconds until each vehicle reaches the one ahead in its lane at current speeds."""
    return alerts.time_to_collision(_kinematics(spark, base))


def repeat_speeders(spark: SparkSession, base: str) -> DataFrame:
    """Plates over the limit in at least three windows on one highway."""
    return alerts.repeat_speeders(_kinematics(spark, base))


def speed_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle windows per highway and half-cell-per-second speed bucket."""
    return alerts.speed_histogram(_kinematics(spark, base))


def speeding_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Share of measured vehicle windows that were speeding, and mean speed, per highway and hour."""
    return alerts.speeding_rate_by_hour(_kinematics(spark, base))


def window_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile speed per highway and window."""
    return alerts.window_speed_quantiles(_kinematics(spark, base))


def speed_by_lane(spark: SparkSession, base: str) -> DataFrame:
    """Measured vehicle windows, mean speed and share speeding per highway and lane."""
    return alerts.speed_by_lane(_kinematics(spark, base))


# --- road state -------------------------------------------------------------

def tick_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Road state every 2-second tick: each vehicle's last position and its step since the previous tick."""
    return _snapshot(spark, base)


def road_order(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles on each highway ranked from front to back at every tick."""
    return road.road_order(_snapshot(spark, base))


def cell_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles per occupied cell and tick, classed single, crowded or jammed."""
    return road.cell_occupancy(_snapshot(spark, base))


def blocking_vehicle(spark: SparkSession, base: str) -> DataFrame:
    """For each vehicle and tick, the nearest vehicle ahead in its lane that its next step would reach."""
    return road.blocking_vehicle(_snapshot(spark, base))


def free_lanes(spark: SparkSession, base: str) -> DataFrame:
    """For each blocked vehicle, the neighbouring lanes it could move into without reaching anyone."""
    snap = _snapshot(spark, base)
    return road.free_lanes(snap, road.blocking_vehicle(snap), _highways(spark, base))


def open_entry_lanes(spark: SparkSession, base: str) -> DataFrame:
    """Lanes of each known highway and tick whose first cells are clear for a new vehicle."""
    return road.open_entry_lanes(_snapshot(spark, base), _highways(spark, base))


def flow_speed_ahead(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's step against the distance-weighted mean step of the traffic ahead."""
    return road.flow_speed_ahead(_snapshot(spark, base))


def headway_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of vehicle pairs per highway and gap in cells to the vehicle ahead in the lane."""
    return road.headway_distribution(_snapshot(spark, base))


def platoons(spark: SparkSession, base: str) -> DataFrame:
    """Runs of at least three vehicles following within two cells in one lane at one tick."""
    return road.platoons(_snapshot(spark, base))


def jam_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of at least three occupied cells per highway and tick."""
    return road.jam_clusters(road.cell_occupancy(_snapshot(spark, base)))


def highway_density_series(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles, moving vehicles and density per cell for every highway and tick."""
    return road.highway_density_series(_snapshot(spark, base), _highways(spark, base))


def congestion_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Per highway, the twenty cells most often crowded or jammed."""
    return road.congestion_hotspots(road.cell_occupancy(_snapshot(spark, base)))


# --- trips and vehicle state -------------------------------------------------

def _points(spark: SparkSession, base: str) -> DataFrame:
    return trips.trip_points(_reports(spark, base))


def _road_points(spark: SparkSession, base: str) -> DataFrame:
    """Trip points to be joined with the road catalogue, which has no nameless road.

    Spark would leave such reports out on only one of the two ways by which a
    trip's reports are read, and then have to shuffle them for each.
    """
    return trips.trip_points(_reports(spark, base).where(F.col("highway").isNotNull()))


def vehicle_trips(spark: SparkSession, base: str) -> DataFrame:
    """One row per vehicle trip: start, end, reports, distances, exit, lane changes, mean speed."""
    return trips.vehicle_trips(_reports(spark, base))


def backward_steps(spark: SparkSession, base: str) -> DataFrame:
    """Reports where a vehicle's distance went down within a trip."""
    return trips.backward_steps(_points(spark, base))


def crash_suspects(spark: SparkSession, base: str) -> DataFrame:
    """Trips that went silent on the road at least 40 s before the data ends."""
    rep = _reports(spark, base)
    return trips.crash_suspects(trips.trips_from_points(trips.trip_points(rep)), trips.end_of_data(rep))


def lane_change_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Lane changes within trips per highway and 10-cell band, to find where traffic weaves."""
    return trips.lane_change_hotspots(_points(spark, base))


def trip_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile travel time of completed trips per highway."""
    return trips.trip_time_quantiles(trips.vehicle_trips(_reports(spark, base)))


def cell_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles crossing each known highway's middle cell, per minute."""
    return trips.cell_throughput(_road_points(spark, base), _highways(spark, base))


def reporting_gap_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the interval between a vehicle's consecutive reports, per highway."""
    return trips.reporting_gap_quantiles(_reports(spark, base))


def vehicle_state(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's state (moving, stalled, cleared, exited) at the latest report time."""
    return trips.vehicle_state(_reports(spark, base))


def vehicle_state_changes(spark: SparkSession, base: str) -> DataFrame:
    """When each vehicle started to move, left, fell silent and was cleared, one row per change."""
    return trips.state_changes(_reports(spark, base))


def highway_status(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles on the road, moving vehicles, suspected collisions and exits per highway."""
    return trips.highway_status(trips.vehicle_state(_reports(spark, base)))


def lane_change_rate(spark: SparkSession, base: str) -> DataFrame:
    """Lane changes per hundred cells travelled, per highway and hour in which trips start."""
    return trips.lane_change_rate(vehicle_trips(spark, base))


def traffic_speed_map(spark: SparkSession, base: str) -> DataFrame:
    """Speed, flow and density per 50-cell section and five minutes, to see where and when traffic slows down."""
    return traffic_map.traffic_speed_map(_road_points(spark, base), _highways(spark, base))


def congestion_events(spark: SparkSession, base: str) -> DataFrame:
    """Each stretch of slow traffic from its start to its end, with the time that vehicles lost in it."""
    return traffic_map.congestion_events(traffic_speed_map(spark, base))


def collision_log(spark: SparkSession, base: str) -> DataFrame:
    """One entry per collision or pile-up of vehicles that fell silent near each other."""
    return collisions.collision_log(crash_suspects(spark, base), _highways(spark, base))


def cloned_plates(spark: SparkSession, base: str) -> DataFrame:
    """Plates on two highways at the same time, a sign of a cloned plate or transmitter."""
    return collisions.cloned_plates(vehicle_trips(spark, base), _highways(spark, base))


def arrival_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast, one minute into a trip, of the time left on the highway, learned from earlier trips."""
    return forecast.arrival_forecast(_road_points(spark, base), _highways(spark, base))


# --- data quality -------------------------------------------------------------

def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per highway: rows, documents, nulls, bad lanes, backward steps, shared times and content repeats."""
    return quality.data_quality_report(_reports(spark, base), _highways(spark, base), _points(spark, base))


def unknown_highways(spark: SparkSession, base: str) -> DataFrame:
    """Highway names the catalogue lacks, with the catalogue name they most likely mean."""
    return quality.unknown_highways(_reports(spark, base), _highways(spark, base))


def late_report_audit(spark: SparkSession, base: str) -> DataFrame:
    """How late reports reach the store and how many arrive out of order, per highway and hour."""
    return quality.late_report_audit(_reports(spark, base))


def wire_line_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Queue messages delivered more than once, with first and last delivery times."""
    return quality.wire_line_redeliveries(read_table(spark, base, "wire_lines"))


def change_feed_op_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change-feed events per operation type ('invalid' for unreadable bodies), with repeats and documents."""
    return quality.change_feed_op_counts(read_table(spark, base, "position_changes"))
