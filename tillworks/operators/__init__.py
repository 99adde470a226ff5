"""Business logic implemented as DataFrame transformations.

Operators never read from or write to a warehouse. Those that modify tables return only the inserted
or updated rows. Those that assign row numbers or reuse a result execute eagerly and checkpoint the
intermediate data they need.
"""
