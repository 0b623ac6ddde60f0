"""Column expressions that use only Spark built-ins and accept a Column or a column name."""
