"""DataFrame transformations over sales.

Most take cleaned sales (see ``cleaning``) and the grouping columns ``by``: pass ``["store_id"]``
for per-store results, or no columns to aggregate over the whole chain.
"""
