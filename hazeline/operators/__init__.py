"""DataFrame transformations. None of them reads or writes a table.

Argument names indicate the grain: `readings` has one row per station and day, `registry`
one row per station, and `events` one row per verified stage change.

A station's rows and a city's daily aggregates are bounded by the date range, so a single task may
process them. A city's rows, stations and events are unbounded and never go to a single task.
"""
