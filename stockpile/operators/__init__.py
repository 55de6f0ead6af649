"""DataFrame-to-DataFrame operators: preparation, the three jobs, profiling and resizing."""
