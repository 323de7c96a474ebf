"""honeyflow: security-event analytics as Spark DataFrame jobs.

Honeypot, firewall, authentication and SIEM feeds are parsed into typed
tables, enriched with location and reputation, correlated into bursts and
attack chains, triaged into alerts and actions, rolled up for dashboards and
turned into counter series with alert rules.  Every job is a function from
DataFrames to a DataFrame, so the same code serves batch runs and Structured
Streaming where Spark allows it.
"""

from honeyflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
