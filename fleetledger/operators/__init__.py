"""DataFrame-to-DataFrame transformations.

Operators expect lowercase GUIDs, as returned by every reader in :mod:`fleetledger.sources`; pass
other inputs through :func:`fleetledger.sources.tables.lowercase_guids`. They tolerate redelivered
rows and never read the system clock: the current time is always passed as an argument.
"""
