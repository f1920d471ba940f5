"""Quality checks for the warehouse and its inputs. Findings are returned as rows, never raised."""
