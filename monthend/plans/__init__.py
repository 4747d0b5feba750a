"""Named queries and jobs over a folder of input tables.

Every query function takes ``(spark, folder)`` plus keyword parameters with
documented defaults, reads the tables it needs from ``folder`` and returns a
DataFrame.  Jobs that publish tables also write them and return the written
result read back.
"""
