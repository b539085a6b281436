"""textyard: text-corpus statistics as Spark DataFrame jobs.

The package reads text lines (from text files, from a delivered-lines table, or
from a documents table), tokenizes them with one of several word definitions,
and computes frequencies, histograms, means, distinct counts, rankings and
extremes with built-in Spark SQL expressions, so Catalyst plans every job and
the work spreads over the cluster.

Layout:

* ``functions``  - Column expressions: tokenizers, per-line measures, record parsers.
* ``sources``    - readers and writers: tables, text files, ``key<TAB>value`` files.
* ``operators``  - DataFrame -> DataFrame building blocks (counts, means, ranking, ...).
* ``plans``      - named end-to-end jobs over the input tables.
* ``streaming``  - Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.2.0"
