"""Finance analyses that support the monthly reports. Each is a function from source tables to a DataFrame."""
