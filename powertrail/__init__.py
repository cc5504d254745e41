"""powertrail: Spark jobs for appliance power logs.

The library turns raw device log files into power-on sessions, keeps the
sessions of active devices, and enriches each session with the nearest
weather observation of its city and day. Every step is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans it and
the work scales with the cluster.
"""

from powertrail.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
