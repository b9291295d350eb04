"""Individual steps of the three reporting jobs, each exposed as its own table.

The steps use the same operators as the jobs. Run one to trace an unexpected figure in a report back
to its source rows, or to compute a single metric.
"""
