"""starload: incremental star-schema loading on Spark.

The package loads a retail star schema (a product dimension, a payment junk
dimension and a sales fact) from source tables, one high-water mark per source,
using only DataFrame operations so that every step scales with the cluster.

Layout:

* ``functions``  - column expressions: text cleaning, measures, date keys, marks.
* ``operators``  - DataFrame to DataFrame building blocks: delta filters,
  latest row per key, surrogate keys, key lookups, upserts.
* ``sources``    - reading source tables and the warehouse table store.
* ``plans``      - the retail load pipeline, reports and the jobs built on them.
* ``streaming``  - the continuous, file-driven form of the fact load.
"""

__version__ = "0.1.0"
