"""Graph algorithms on DataFrames of (source, target) edges. Results are keyed by `id`.

Undirected graphs list each edge once. No algorithm collects a hub's neighbours in a single task,
and all of them materialize their state to the shared scratch directory between iterations.
"""
