"""shoprules: the data work of a small shop database as Spark jobs.

* ``specs``: declared tables and rules.
* ``sources``: typed reads and writes.
* ``functions``: shared column expressions.
* ``operators``: DataFrame-to-DataFrame building blocks.
* ``plans``: named jobs over a folder of tables.
* ``streaming``: the same rules on arriving feeds.
"""

__version__ = "0.1.0"
