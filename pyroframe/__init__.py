"""pyroframe: Spark-native profiling, cleaning, feature work and regression for wide
wildfire observation tables.

The package is a library of plain functions over ``pyspark.sql.DataFrame``:

* ``pyroframe.functions`` - column expressions (list means, date parts, missing-value
  predicates, the portable key hash).
* ``pyroframe.operators`` - DataFrame operators (profiles, quantiles, correlation,
  sampling, scaling, PCA, clustering, regression, metric reports).
* ``pyroframe.sources`` - readers and writers (delimited delivery files, reports, CSV
  export, versioned datasets).
* ``pyroframe.plans`` - the cleaning pipelines and the named jobs that compose the
  operators over an input folder of Parquet tables.
* ``pyroframe.streaming`` - Structured Streaming jobs over arriving delivery files.

Operators never create sessions or hard-code paths; jobs take the input folder as an
argument and write under the output folder named by the session (see
``pyroframe.session``).
"""

__version__ = "0.1.0"
