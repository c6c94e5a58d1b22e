"""Column expressions. None of them depends on the time zone of the session or machine."""
