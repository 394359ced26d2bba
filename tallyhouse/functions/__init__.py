"""Column expressions. None of them shuffles, reads data or depends on the session time zone."""
