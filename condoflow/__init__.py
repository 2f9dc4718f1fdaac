"""condoflow: load, validate and report on condominium-management data with Spark.

The package turns raw delivery files (condominiums, properties, residents and
transactions) into constrained entity tables and publishes transaction totals.
Everything runs as DataFrame plans so the same code scales from a laptop to a
cluster:

* ``condoflow.model``      -- one declaration per entity table (columns, key, rules)
* ``condoflow.sources``    -- Parquet extracts, the CSV inbox, CSV folders, JDBC
* ``condoflow.functions``  -- column expressions (field conversion, lineage, text)
* ``condoflow.operators``  -- current versions, joins, reports, checks, keys, rows
* ``condoflow.plans``      -- table lifecycle, batch ingest, report publishing
* ``condoflow.streaming``  -- the inbox stream loader and running totals
"""

__version__ = "0.1.0"
