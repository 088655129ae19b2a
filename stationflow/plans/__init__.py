"""The named warehouse jobs.

Every job is a function of ``(spark, data_dir, ...)`` that reads the raw
capture tables (and the loaded fact tables) from ``data_dir`` and returns a
DataFrame.  Jobs that store a table write it under a fresh folder of the
shared output root (see ``stationflow.session``) unless a location is
given, and return what they stored, read back.
"""
