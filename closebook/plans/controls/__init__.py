"""Controls that validate the reports: source audits, rule coverage, bridges and reconciliations."""
