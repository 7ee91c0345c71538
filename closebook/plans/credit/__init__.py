"""Customer credit analyses: outstanding liability, expiry, return on credit and sharing between accounts."""
