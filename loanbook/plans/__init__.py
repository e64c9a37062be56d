"""End-to-end jobs over a folder of portfolio tables.

Each public function here takes ``(spark, root)``, where ``root`` is a folder
holding the tables as ``<name>.parquet``, and returns a DataFrame. Jobs that
write put their output in a fresh folder under the session's work folder
(see ``loanbook.session``); the library functions they call take explicit
target paths, so a production job can name its own.
"""
