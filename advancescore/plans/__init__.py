"""The jobs: each composes sources and operators into one query over a folder of tables.

Every public function named like a report takes ``(spark, tables_dir)`` and
returns a lazy DataFrame; nothing is collected to the driver.
"""
