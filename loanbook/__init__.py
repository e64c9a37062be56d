"""loanbook: consumer-loan portfolio analytics on Apache Spark.

The package cleans, validates, enriches and loads applicant, bureau, loan and
repayment tables, and reports on them. Every operator is a plain function from
DataFrames to a DataFrame, built from Spark's DataFrame API so that Catalyst
plans it and the same code runs on a laptop or a cluster.

Layout:

- ``loanbook.schema``      table definitions: columns, keys, domains, limits
- ``loanbook.functions``   column expressions shared by the operators
- ``loanbook.sources``     typed reads, writes, surrogate keys
- ``loanbook.operators``   cleaning, features, lending rules, validation,
                           reports, servicing, scores, models
- ``loanbook.plans``       end-to-end jobs over a folder of tables
- ``loanbook.streaming``   Structured Streaming versions of the feeds
"""

__version__ = "0.1.0"
