"""Report and analysis plans: each function builds one result DataFrame."""
