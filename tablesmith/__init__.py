"""tablesmith: generate, validate and search relational test tables on Spark.

The package is a set of DataFrame-to-DataFrame operators and the jobs built
from them:

* ``functions``  - Column expressions: seeded draws, check digits, text
  rendering, trigram sets and an English stemmer for the distinct vocabulary.
* ``sources``    - table readers with declared schemas, integer and timestamp
  series, the word dictionary, and sinks (overwrite, idempotent append,
  range-bucketed writes and pruned lookups).
* ``operators``  - generators, validation and cleaning, relational helpers
  (dense numbering, exact sampling, duplicate groups) and text search.
* ``plans``      - end-to-end jobs over the vehicle registry, the word
  corpora and the daily grid.
* ``streaming``  - Structured Streaming ingestion of offences.
"""

__version__ = "0.1.0"
