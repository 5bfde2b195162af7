"""Column-level helpers shared by the operators: rounding, clocks, formatting."""
