"""Column expressions that use only native functions, so they benefit from Spark code generation."""
