"""tidewater: Spark jobs for rental-listing analytics and multi-label message classification.

The package is organised by role:

* ``sources``   -- declared table schemas, readers and writers, model storage.
* ``functions`` -- column expressions (parsing, missing-value tests, special functions).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (profiles, ranks,
  histograms, correlations, tests, text, machine learning).
* ``plans``     -- the named analyses, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs that score arriving requests.
"""

__version__ = "0.1.0"
