"""riskflow: card-fraud scoring, training and monitoring on Spark.

The package is a set of DataFrame functions.  ``functions`` holds column
expressions, ``operators`` holds DataFrame-to-DataFrame building blocks,
``sources`` reads and writes tables, topics, reports and models,
``plans`` composes them into batch jobs and ``streaming`` into Structured
Streaming jobs.
"""

__version__ = "0.1.0"
