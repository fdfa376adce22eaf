"""ringtrial: proficiency-testing statistics on Spark.

Many laboratories measure the same sample lot; this package finds the
consensus value per sample, removes outliers, compares peer groups, sweeps
candidate target values to score each laboratory, and keeps the result tables
current from a change stream.  Everything is expressed as DataFrame / SQL
plans so that Catalyst and adaptive execution choose the physical strategy.

Sub-packages:

* ``sources``   - table readers, change-message decoding, keyed sinks
* ``functions`` - column expressions (rounding, keys, guards)
* ``operators`` - DataFrame -> DataFrame building blocks (statistics,
  robust estimators, evaluation sweep, indices, reports)
* ``plans``     - end-to-end queries over a folder of tables
* ``streaming`` - Structured Streaming jobs built on the same operators
"""

__version__ = "0.1.0"
