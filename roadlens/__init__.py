"""roadlens: road-telemetry analytics on Spark.

Position reports from vehicles on multi-lane highways are turned into
trajectories, kinematics, speeding and collision-risk alerts, road-state
snapshots, trips and running counts.  Every operator is a DataFrame
function built from Spark's own expressions; the live paths run on
Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
