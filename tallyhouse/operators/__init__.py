"""DataFrame transformations shared by the reports.

All of them assume that keys may be heavily skewed, so none sends an entire group of fact rows to a
single task.
"""
