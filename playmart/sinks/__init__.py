"""Output sinks: the warehouse, its tables in the SQL catalog, and the CSV event file."""
