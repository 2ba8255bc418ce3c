"""Reports over run history, the ledger, the job catalog and backup manifests.

Like the operators, these are DataFrame transformations that expect lowercase GUIDs. Windows
partitioned by job or server run on rows pre-aggregated to one per second, hour, day or snapshot,
so partition size is bounded by the time range rather than by job or server activity.
"""
