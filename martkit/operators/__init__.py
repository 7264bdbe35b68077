"""Domain-agnostic DataFrame transformations.

All operators assume heavy skew: a single key may hold a third of the rows. They aggregate before
shuffling, and run window functions only over bounded groups, such as one row per day, or through
``OrderedGroups``. Column names that start with an underscore are reserved for internal use.
"""
