"""Column expressions for dates, money, text and rate documents."""
