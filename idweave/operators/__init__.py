"""Identity resolution rules, implemented as DataFrame transformations.

They use the column names from :mod:`idweave.algorithms` and the following DataFrame naming conventions:

=========  ==========================================================================
links      raw link rows, including invalid ones
keyed      valid link rows, with their endpoint keys as ``src`` and ``dst``
labelled   one row per identifier: node, id_type, id_value, weight and component
members    labelled rows with their identity's ``representative`` and ``identity_id``
=========  ==========================================================================
"""
