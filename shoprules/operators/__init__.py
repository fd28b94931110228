"""DataFrame-to-DataFrame operators.

Each operator takes DataFrames (never paths) and returns DataFrames. The
grouping of the modules:

* Reports, pricing and identity linking: ``reports``, ``pricing``,
  ``identity``.
* Constraint checks: ``constraints``.
* Inserts, conflict skipping, updates and cascades: ``changes``.
* Stock rules and admission: ``stock``.
* Row policies: ``access``.
* Order placement and change replay: ``lifecycle``, ``replay``.
* Chunked running totals: ``sequence``.
"""
