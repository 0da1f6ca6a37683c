"""Whole runs composed from the operators: the detector, the calculator,
incremental recompute, and the snapshot stores they write."""
