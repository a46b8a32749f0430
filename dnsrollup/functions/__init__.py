"""Column expressions for log lines, IP addresses, domains, timestamps and counter keys.

All use built-in Spark functions and stay within codegen. None depends on the session time zone or
ANSI mode.
"""
