"""DataFrame operators: row policies, range indexes and range joins, geography joins, ranking."""
