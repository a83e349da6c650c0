"""Dataset-level plans, and the jobs that run them from input folders to output folders."""
