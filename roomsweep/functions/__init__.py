"""Column expressions that use only built-in Spark functions and are independent of session time zone and ANSI mode."""
