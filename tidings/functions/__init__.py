"""Column-level building blocks: text, time and wire-format expressions.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation on executors.
"""
