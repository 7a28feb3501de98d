"""Pipeline jobs for a study. Each takes folder paths, reads the previous job's output, and is safe to rerun."""
