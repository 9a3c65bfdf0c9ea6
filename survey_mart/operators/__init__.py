"""DataFrame operators: flattening, dimension lookups, grouping helpers."""
