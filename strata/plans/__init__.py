"""Ready-to-run queries over a folder of source tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame. Queries whose job writes a
layer write it to a fresh folder under the session's checkpoint folder.
"""
