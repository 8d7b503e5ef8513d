"""Reports, integrity rules and write operators over the school tables.

Each operator is a function from DataFrames (and scalar parameters) to a
DataFrame.  None collects data rows to the driver.
"""
