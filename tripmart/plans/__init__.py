"""Multi-step jobs that modify a warehouse: loads, reloads, maintenance and repairs."""
