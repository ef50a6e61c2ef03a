"""cafecast: weather-aware retail analytics on Apache Spark.

The package cleans till exports and live sales messages, flattens weather
archives and forecast messages, joins sales to each shop's daily weather and
publishes revenue reports, weather correlations, a linear revenue model and
demand plans.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so batch jobs and Structured Streaming queries
share the same rules.

Layout:

* ``functions``  -- ``Column`` builders: parsing, text tidying, labels, calendar.
* ``sources``    -- table readers, payload decoders and keyed table writers.
* ``operators``  -- validation, joins, reports, the revenue model, demand planning.
* ``streaming``  -- checkpointed streaming jobs over the live feeds.
* ``plans``      -- named jobs that read the input tables and return a result.
"""

__version__ = "0.1.0"
