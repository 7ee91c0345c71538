"""Collections and receivables by period, order and collector."""
