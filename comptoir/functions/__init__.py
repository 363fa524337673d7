"""Column expressions shared by the jobs; all run JVM-side in whole-stage codegen."""
