"""DataFrame-to-DataFrame operators: corridors, lines, rates and volumes."""
