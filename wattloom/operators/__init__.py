"""DataFrame-to-DataFrame transformations.

Operators do not write output tables. Those that reuse a reduced intermediate result materialize it in scratch
storage, and therefore trigger Spark jobs when called.
"""
