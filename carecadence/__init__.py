"""Appointment-booking engagement analytics on Spark.

The library turns raw booking landings (two booking feeds, the booking change log and the
doctor, patient, address and calendar tables) into staged views, dimensions, an incrementally
loaded booking fact, monthly doctor and patient engagement facts and two KPI marts, with key,
reference, accepted-value and freshness checks. Every transform is a DataFrame-to-DataFrame
function so Catalyst plans the whole chain; reads and writes sit at the edges.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
