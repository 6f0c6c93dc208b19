"""relkit: validated loading, integrity checks and analytics for a graduate-employment registry.

The registry holds six related tables (locations, departments, companies, postings,
graduates, applications) plus a feed of removal requests. Every job in this package is
a Spark DataFrame program: it reads whole tables, lets Catalyst push filters and prune
columns into the Parquet scans, and shuffles only on the keys it joins or groups by.

Layout:

* ``relkit.sources``   -- table schemas and specs, readers, the shared work folder.
* ``relkit.functions`` -- column expressions (widths, strict dates, message text, means).
* ``relkit.operators`` -- reusable DataFrame operators (rules, key checks, dense ranking,
  cascades, copy removal).
* ``relkit.plans``     -- the registry's queries, checks, loads, removals, reports and
  SQL functions, each as a function of DataFrames plus a ``(spark, base_dir)`` job.
* ``relkit.streaming`` -- Structured Streaming versions of the loads and live results.
"""

__version__ = "0.1.0"
