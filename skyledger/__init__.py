"""skyledger: a Spark-native warehouse for a travel agency's bookings.

The package turns three raw feeds (the traveller register, flight legs and
hotel stays) into a relational layer, a dimensional warehouse and a set of
business answers, using DataFrame operations that run unchanged from a laptop
to a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
