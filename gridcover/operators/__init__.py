"""DataFrame operators. Each takes and returns DataFrames and adds no action of its own,
except where a docstring says it reads a small, bounded catalogue to shape a plan."""
