"""DataFrame transformations that take their inputs as arguments and reference no table or topic.

Most are lazy and only build a query plan. Those that iterate, reuse a result or detect hot keys
run that part of their work eagerly.
"""
