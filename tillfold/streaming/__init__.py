"""Tables updated incrementally as till rows and uploads arrive.

Exports can arrive weeks late and must not be dropped, so there is no watermark. Without one,
Spark's state store would never evict a key, so state is kept in the saved tables instead.
Each micro-batch is reduced to partial aggregates, which are appended as a new part
exactly once per batch ID.
"""
