"""E-commerce analytics, implemented as transformations from event DataFrames to a result DataFrame.

Unless stated otherwise, times and durations are in seconds and input rows are not deduplicated.
Strings are compared exactly. Plans use plain window functions only after aggregating to one row per
key and period, so partition size is bounded by the number of periods.
"""
