"""Workload reporting for a chain of veterinary clinics, on Spark.

The library turns invoice data into per-clinic, per-month counts and standard hours
for each service class. It is a set of ``DataFrame -> DataFrame`` transforms and
``Column`` builders:

* ``vetload.functions``  column builders: cleaning, dates, money, labels, prices
* ``vetload.operators``  rules, filters, joins, aggregates, profiling, schema checks
* ``vetload.plans``      the composite jobs: extracts, preparation, reports, further indicators
* ``vetload.sources``    source tables, snapshots, JDBC, saved SQL, report writers
* ``vetload.streaming``  incremental snapshot and streaming report
* ``vetload.jobs``       ready-made jobs over a folder of source tables
* ``vetload.cli``        command line (``python -m vetload``) for the extract, report and stream jobs
"""

__version__ = "0.1.0"
