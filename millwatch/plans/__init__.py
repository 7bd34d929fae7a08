"""Composite dataflows: batch runs, reruns, restarts and increments."""
