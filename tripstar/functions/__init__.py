"""Column expressions shared by the operators. Each returns a Column and runs
inside whole-stage code generation; none is a Python UDF, except the accent
fold of region names, which runs on distinct names only."""
