"""Column expressions for dates, text cleaning, monetary amounts and business rules."""
