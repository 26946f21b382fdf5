"""taquilla: a PySpark engine for cinema ticket-sales data.

It ingests messy sales drops (CSV, JSON, Excel workbooks), cleans and types
them, loads them incrementally into a validated star schema (five dimensions
and one fact table) and computes the box-office KPIs (occupancy, revenue,
year-over-year growth, premium-room share, rankings) at any grain.

Sub-packages:

* ``functions``  column expressions: text cleaning, number/date parsing,
  accent- and case-insensitive match keys.
* ``sources``    drop-folder manifest and the CSV, JSON and workbook readers.
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, lookups,
  dimension deltas, fact rows, integrity checks, KPI measures, sketches.
* ``plans``      named jobs over a folder of tables: reports, staging loads,
  the star sync and the scheduled drop-folder ingest.
* ``streaming``  Structured Streaming versions of the staging and sync jobs.
"""

__version__ = "0.1.0"
