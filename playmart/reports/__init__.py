"""Reports on the stored star schema and the staged activity log."""
