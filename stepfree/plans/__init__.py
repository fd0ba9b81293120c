"""Pipeline jobs and reports.

``terms`` and ``priority`` contain the shared definitions. Each sub-package provides DataFrame transformations
along with entry points that take ``(spark, data_dir)`` and read the input tables.
"""
