"""DataFrame-to-DataFrame operators: joins, reports, sequences, quality checks.

Every operator takes and returns DataFrames and adds no action of its own, so
a chain of them is one lazy plan that Catalyst optimises as a whole.
"""
