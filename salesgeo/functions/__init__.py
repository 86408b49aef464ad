"""Column expressions: line splitting, id and price parsing, address keys and CIDR host ranges."""
