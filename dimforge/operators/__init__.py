"""Generic DataFrame -> DataFrame operators.

Column names, periods and thresholds are parameters; nothing here is tied to
one data set.  Operators never collect rows to the driver and never change
session settings; only ``dimforge.sources`` touches storage.
"""
