"""wellspark: monthly oil and gas production and well registry warehouse on Spark.

The library turns wide files of daily production rates into monthly volumes,
cleans well registry extracts, loads both into a dimensional warehouse with
re-runnable upserts and stable surrogate keys, and reports trailing totals,
county rankings, production per well and year-over-year change.

Every operator is a DataFrame-in, DataFrame-out function; the modules are

- ``functions``: column expressions (text, numbers, dates, volumes, points)
- ``sources``: readers for rate sheets, registry extracts, workbooks and tables
- ``operators``: reusable relational building blocks (keys, series, dimensions,
  integrity)
- ``plans``: the loading pipelines, the warehouse load and the reports
- ``streaming``: incremental maintenance of the fact and the well dimension
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
