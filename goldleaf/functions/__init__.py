"""Column expressions shared by the jobs: strict text parsing, key cleanup,
digests, masks and time-zone conversion.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
