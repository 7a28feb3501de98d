"""NumPy kernels that process one bounded block of rows at a time within a task."""
