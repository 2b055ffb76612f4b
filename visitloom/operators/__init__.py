"""Generic DataFrame operators, independent of any report or model.

No operator sends an entire column or group to a single task, however skewed the data is.
"""
