"""Column expressions shared by the jobs.  All are built-in Spark SQL expressions,
so they stay inside whole-stage code generation."""
