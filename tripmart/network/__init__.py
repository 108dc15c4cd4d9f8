"""Graph algorithms with zones as vertices and trip routes as edges.

Each job first aggregates trips to one row per route. Iterations are joins over those rows,
checkpointed to shared storage, so their cost does not grow with the number of trips.
"""
