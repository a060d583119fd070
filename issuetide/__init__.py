"""Spark-native analytics over issue-tracker exports.

The package reads raw issue search pages (nested issue records plus a request
log), reconciles the scans, merges versions into current issues, flattens them
through a declarative field mapping and builds report tables for any number of
projects.  Every job is a DataFrame plan; nothing pulls issue rows to the
Spark driver.

Layout:

* ``sources``   -- table readers with declared schemas and the paged search source
* ``functions`` -- column expressions (dates, transforms, dotted paths, labels)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs: the bug report, saved reports, job entry points
* ``streaming`` -- Structured Streaming versions of landing and merging
"""

__version__ = "0.1.0"
