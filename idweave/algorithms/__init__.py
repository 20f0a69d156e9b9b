"""Graph algorithms on DataFrames.

The algorithms share these column conventions. ``node`` is a vertex: an identifier key, a number, or a struct
of those. ``src`` and ``dst`` are the endpoints of an undirected edge; *pairs* are deduplicated edges without
self-loops. ``component`` is a numeric connected component id that is only valid within one run.
"""
