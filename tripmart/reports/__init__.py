"""The report catalogue. Every report takes a :class:`~tripmart.operators.star.Star`."""
