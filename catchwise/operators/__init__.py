"""DataFrame-to-DataFrame operators: first purchases, cohorts, catchments, households."""
