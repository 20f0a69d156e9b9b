"""End-to-end jobs.

:mod:`~idweave.plans.runs` contains the entry points that take input and output paths. The other
modules define functions that take ``(spark, data_dir)``, read the standard tables from the data
directory, apply the operators with default settings, and return the result. These jobs write tables
to their ``output`` directory if one is given, and to scratch space otherwise.

Unless a job documents otherwise, these conventions apply:

* A link row is *valid* if both types and values are neither null nor empty and neither type contains
  a colon. Invalid rows are ignored. Strings are compared byte by byte and are never trimmed.
* Links are undirected. Each row adds 10 to the weight of its pair and of each endpoint, so
  duplicate rows count.
* An *identity* is a connected component of the link graph. Its *representative* is the first member
  ordered by (weight, value, type), and its ``identity_id`` is the MD5 hex digest of that member's
  ``type::value``.
* *Members* are rows (id_type, id_value, identity_id), one per identifier. *Profiles* are rows
  (identity_id, id_map, generate_date), where ``id_map`` lists the identity's sorted values by type.
* In a pair (a_type, a_value, b_type, b_value), ``a`` is the endpoint that sorts first by (type, value).

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries; the tests compare their results.
"""
