"""tablewatch: table-health monitoring as Spark DataFrame jobs.

The package finds stale tables, row-count drift and schema changes, runs
declared metric checks and data tests, loads test-run result documents,
keeps rerun-safe daily histories and turns the findings into alert and
triage tables. Every operator takes and returns DataFrames, so the work
runs on the cluster and Catalyst plans it.

Subpackages:

* ``functions`` - column expressions shared by the operators (UTC dates,
  elapsed hours, exact drift test, test-id splitting, message text).
* ``sources`` - table reads, test-run document parsing, history stores
  and JDBC input/output.
* ``operators`` - the monitors, checks, tests, probes, profiles, reports
  and alerts.
* ``plans`` - end-to-end jobs (daily run, catch-up, incremental load) and
  the named jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the continuous monitors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
