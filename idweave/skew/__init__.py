"""Skew handling that bounds task size: salted joins, size-bounded buckets, and a size limit on list-valued rows."""
