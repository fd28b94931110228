"""Named jobs taking ``(spark, tables_dir)``, each with reference SQL beside it."""
