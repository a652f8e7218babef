"""Expression helpers that take and return Columns and never operate on a DataFrame."""
