"""Structured Streaming jobs that incrementally update warehouse tables.

Messages can arrive days or weeks late and must not be dropped, so there are no watermarks and state never
expires. State is kept in a streaming aggregation where possible. Spark's other stateful operators shuffle
all rows for a key to one task, so jobs that would need them keep their state in warehouse tables instead,
which are committed atomically with the output.
"""
