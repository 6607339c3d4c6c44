"""panelforge: Spark jobs for indicator time-series panels.

An observation is (indicator, country, date, value) and a series is one
(indicator, country).  Observations arrive as API responses and CSV landings
(the raw zone), are typed and filtered into partitioned Parquet (the trusted
zone) and summarised into one mean per series (the refined zone).

Subpackages:

* ``functions`` -- column expressions: year and value parsing, envelope parsing,
  name normalisation.
* ``operators`` -- DataFrame -> DataFrame steps: landing selection, labelling,
  cleaning, aggregates, series analytics, quantiles, sketches.
* ``sources`` -- table, CSV, Parquet and API readers and the zone writers.
* ``plans`` -- composed jobs and the named queries over the panel tables.
* ``streaming`` -- Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
