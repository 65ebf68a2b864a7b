"""Structured Streaming jobs over files arriving in the landing area.

Every job keeps its progress (and state) in a checkpoint folder, so a stop
and restart resumes without losing or repeating a file. Facts are appended to
the fact table under the batch's number; the other sinks are written per
micro-batch into a folder named by the batch id and replaced if the batch runs
again. Either way a repeated batch adds nothing.
"""

from tripyard.streaming.copy_monitor import copy_monitor_result, start_copy_monitor
from tripyard.streaming.trip_facts import start_trip_fact_stream
from tripyard.streaming.zone_counts import start_zone_counts, zone_counts_result

__all__ = [
    "copy_monitor_result",
    "start_copy_monitor",
    "start_trip_fact_stream",
    "start_zone_counts",
    "zone_counts_result",
]
