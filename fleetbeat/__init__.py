"""fleetbeat: Spark jobs for monitoring a bus fleet from GTFS-Realtime vehicle positions.

The package is organised by what each part does:

* ``functions`` - Column expressions (epoch parsing, path stamps, rounding, labels).
* ``sources``   - readers and writers: report tables, landed JSON snapshots,
                  protobuf payloads, Parquet/CSV outputs.
* ``operators`` - DataFrame -> DataFrame building blocks (flattening, validation,
                  newest report per vehicle, route/trip metrics, KPIs, rankings,
                  landing-folder audits, poller-log parsing).
* ``plans``     - end-to-end jobs that read a data folder and return a result
                  DataFrame: the refresh, the dashboard, the audits.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
