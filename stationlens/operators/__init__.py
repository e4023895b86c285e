"""DataFrame -> DataFrame building blocks.

Operators take the curated observations (``obs``: station, date,
observation, value and the station attributes) or raw rows, and return lazy
DataFrames; nothing is collected to the driver.
"""
