"""sintonia: media-monitoring analytics on Spark.

Match transcribed radio stories against every client's keywords, build ranked and
highlighted feeds for all users at once, digest alerts, keep the catalogue tables,
and catalogue and cut the recording archive, all as DataFrame jobs.

Packages: ``sources`` (schemas, readers, writers, archive listing), ``functions``
(Column expressions), ``operators`` (DataFrame-to-DataFrame building blocks),
``plans`` (ready jobs over a folder of tables) and ``streaming`` (incremental jobs).
"""

__version__ = "0.1.0"
