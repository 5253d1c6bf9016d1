"""Column expressions shared by the operators: record parsing, tokenising and
value formatting.  All are built-in Spark expressions except one vectorised
formatter."""
